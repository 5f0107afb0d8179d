-- Films with stock poster and overview where NULL or empty.
SELECT id, title, genres,
       CASE WHEN poster_url IS NULL OR poster_url = ''
            THEN 'https://image.tmdb.org/t/p/w500/q6y0Go1tsGEsmtFryDOJo3dEmqu.jpg' ELSE poster_url END AS poster_url,
       CASE WHEN overview IS NULL OR overview = '' THEN 'No overview available.' ELSE overview END AS overview,
       release_date, rating_avg
FROM films
