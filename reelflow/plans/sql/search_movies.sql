-- Films whose title or genres contain 'noir', ignoring case.
SELECT id, title, genres, poster_url, overview, release_date, rating_avg
FROM films
WHERE coalesce(lower(title) LIKE '%noir%' ESCAPE '\', false)
   OR coalesce(lower(genres) LIKE '%noir%' ESCAPE '\', false)
