-- The event log, unchanged.
SELECT id, user_id, movie_id, event_type, event_timestamp, processed_at, created_at FROM event_log
