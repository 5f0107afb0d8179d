-- Ten catalog films with the most events, ties to the lower id.
WITH counted AS (
    SELECT movie_id AS id, count(*) AS view_count FROM event_log GROUP BY movie_id
), ranked AS (
    SELECT row_number() OVER (ORDER BY c.view_count DESC, f.id ASC) AS rank,
           f.id, f.title, f.poster_url, f.genres, c.view_count
    FROM counted c JOIN films f ON f.id = c.id
)
SELECT rank::INTEGER AS rank, id, title,
       CASE WHEN poster_url IS NULL OR poster_url = ''
            THEN 'https://image.tmdb.org/t/p/w500/q6y0Go1tsGEsmtFryDOJo3dEmqu.jpg' ELSE poster_url END AS poster_url,
       genres, view_count::BIGINT AS view_count
FROM ranked
WHERE rank <= 10
