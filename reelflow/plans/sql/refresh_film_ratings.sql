SELECT f.id, f.title, f.genres, f.poster_url, f.overview, f.release_date, coalesce(r.mean, 0.0) AS rating_avg
FROM films f
LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM star_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id) r
    ON r.movie_id = f.id
