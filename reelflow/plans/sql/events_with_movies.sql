-- Events of catalog films with title and genres.
SELECT e.id, e.user_id, e.movie_id, e.event_type, e.event_timestamp, f.title, f.genres
FROM event_log e JOIN films f ON f.id = e.movie_id
