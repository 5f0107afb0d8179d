-- Ten most recently processed events.
WITH ranked AS (SELECT row_number() OVER (ORDER BY processed_at DESC, id DESC) AS rank, * FROM event_log)
SELECT rank::INTEGER AS rank, id, user_id, movie_id, event_type, event_timestamp, processed_at
FROM ranked WHERE rank <= 10
