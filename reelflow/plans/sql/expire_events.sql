-- Event log after a 30-day retention from 2027-01-01 00:00 UTC.
SELECT id, user_id, movie_id, event_type, event_timestamp, processed_at, created_at
FROM event_log
WHERE event_timestamp >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 30 DAY
