-- Latest 100 events of every user.
WITH ranked AS (
    SELECT row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, id DESC) AS rank, *
    FROM event_log
)
SELECT user_id, rank::INTEGER AS rank, id, movie_id, event_type, event_timestamp FROM ranked WHERE rank <= 100
