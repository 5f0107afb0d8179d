-- Usable ratings with epoch-millisecond times brought to seconds.
SELECT id, user_id, movie_id, rating,
       CASE WHEN timestamp > 100000000000 THEN CAST(floor(timestamp / 1000) AS BIGINT) ELSE timestamp END AS timestamp
FROM star_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
