-- Cleaned catalog form values with the first failed rule.
WITH t AS (
    SELECT seq, op, set_fields,
           CASE WHEN list_contains(set_fields, 'title') THEN nullif(trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS title,
           CASE WHEN list_contains(set_fields, 'genres') THEN nullif(trim(genres, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS genres,
           CASE WHEN list_contains(set_fields, 'poster_url') THEN nullif(trim(poster_url, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS poster_url,
           CASE WHEN list_contains(set_fields, 'overview') THEN nullif(trim(overview, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS overview,
           CASE WHEN list_contains(set_fields, 'release_date') THEN nullif(trim(release_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS release_date,
           CASE WHEN list_contains(set_fields, 'rating_avg') AND rating_avg IS NOT NULL THEN
                CASE WHEN regexp_full_match(trim(rating_avg, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN CAST(trim(rating_avg, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) ELSE 0.0 END
           END AS rating_avg,
           list_contains(set_fields, 'title') AS has_title,
           list_contains(set_fields, 'genres') AS has_genres
    FROM film_changes WHERE op IN ('insert', 'update')
), r AS (
    SELECT *, CASE WHEN title IS NULL AND (op = 'insert' OR has_title) THEN 'title_required'
                   WHEN genres IS NULL AND (op = 'insert' OR has_genres) THEN 'genres_required'
                   WHEN rating_avg < 0 OR rating_avg > 5 THEN 'rating_out_of_range' END AS reason
    FROM t
)
SELECT seq, op, set_fields, title, genres, poster_url, overview, release_date, rating_avg,
       reason IS NULL AS valid, reason
FROM r
