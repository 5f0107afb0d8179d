-- Both vector tables as published.
SELECT 'user' AS kind, user_id AS id, embedding FROM user_factors
UNION ALL
SELECT 'movie', movie_id, embedding FROM movie_factors
