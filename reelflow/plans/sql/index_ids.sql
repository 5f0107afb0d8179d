-- Dense indexes of the user and movie ids of the usable ratings.
WITH t AS (SELECT * FROM star_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT 'user' AS kind, user_id AS id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS idx
FROM (SELECT DISTINCT user_id FROM t)
UNION ALL
SELECT 'movie', movie_id, (row_number() OVER (ORDER BY movie_id) - 1)::INTEGER
FROM (SELECT DISTINCT movie_id FROM t)
