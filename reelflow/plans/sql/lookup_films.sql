-- Catalog rows of every film any web request asked for.
SELECT id, title, genres, poster_url, overview, release_date, rating_avg
FROM films
WHERE id IN (SELECT movie_id FROM account_actions WHERE movie_id IS NOT NULL)
