-- Page 3 (20 per page) of the films matching 'a', ordered by id.
WITH hits AS (
    SELECT id, title, genres FROM films
    WHERE coalesce(lower(title) LIKE '%a%' ESCAPE '\', false) OR coalesce(lower(genres) LIKE '%a%' ESCAPE '\', false)
), ranked AS (SELECT row_number() OVER (ORDER BY id) AS position, * FROM hits)
SELECT position::BIGINT AS position, id, title, genres FROM ranked WHERE position > 40 AND position <= 60
