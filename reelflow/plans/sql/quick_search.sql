-- Up to ten films whose title contains 'CAFÉ', lowest ids first.
WITH hits AS (SELECT id, title FROM films WHERE lower(title) LIKE '%' || lower('CAFÉ') || '%' ESCAPE '\'),
ranked AS (SELECT row_number() OVER (ORDER BY id) AS rank, id, title FROM hits)
SELECT rank::INTEGER AS rank, id, title FROM ranked WHERE rank <= 10
