-- Latest 100 events of user 3 by event time.
WITH ranked AS (
    SELECT row_number() OVER (ORDER BY event_timestamp DESC, id DESC) AS rank, *
    FROM event_log WHERE user_id = 3
)
SELECT rank::INTEGER AS rank, id, movie_id, event_type, event_timestamp FROM ranked WHERE rank <= 100
