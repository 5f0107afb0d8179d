-- Bar series of the ten most viewed catalog films, least viewed first.
WITH counted AS (
    SELECT movie_id AS id, count(*) AS view_count FROM event_log GROUP BY movie_id
), ranked AS (
    SELECT row_number() OVER (ORDER BY c.view_count DESC, f.id ASC) AS rank, f.title, c.view_count
    FROM counted c JOIN films f ON f.id = c.id
), top AS (
    SELECT * FROM ranked WHERE rank <= 10
)
SELECT ((SELECT count(*) FROM top) - rank + 1)::INTEGER AS position,
       CASE WHEN length(title) > 30 THEN substr(title, 1, 30) || '...' ELSE title END AS label,
       view_count::BIGINT AS value
FROM top
UNION ALL
SELECT 1::INTEGER, 'Chưa có dữ liệu', 0::BIGINT
WHERE NOT EXISTS (SELECT 1 FROM top)
