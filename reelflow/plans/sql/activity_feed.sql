-- Five latest events of catalog films.
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY e.event_timestamp DESC, e.id DESC) AS rank,
           e.user_id, f.title AS movie_title, e.event_type, e.event_timestamp
    FROM event_log e JOIN films f ON f.id = e.movie_id
)
SELECT rank::INTEGER AS rank, user_id, movie_title, event_type,
       strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM ranked WHERE rank <= 5
