-- Display fields of every film.
WITH v AS (
    SELECT *, CASE WHEN poster_url IS NULL OR poster_url = ''
                   THEN 'https://image.tmdb.org/t/p/w500/q6y0Go1tsGEsmtFryDOJo3dEmqu.jpg' ELSE poster_url END AS poster
    FROM films
)
SELECT id, title,
       CASE WHEN genres IS NULL OR genres = '' THEN ['N/A'] ELSE string_split(genres, '|')[1:3] END AS top_genres,
       printf('%.1f', round(coalesce(rating_avg, 0.0), 1)) AS rating_text,
       CASE WHEN release_date IS NULL OR release_date = '' THEN 'N/A' ELSE release_date END AS release_text,
       CASE WHEN strpos(poster, 'w500') > 0
            THEN substr(poster, 1, strpos(poster, 'w500') - 1) || 'original' || substr(poster, strpos(poster, 'w500') + 4)
            ELSE poster END AS poster_full
FROM v
