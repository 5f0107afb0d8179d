-- Events of the hour before 2027-01-01 00:00 UTC and later, newest first.
SELECT row_number() OVER (ORDER BY event_timestamp DESC, id DESC)::INTEGER AS rank,
       id, user_id, movie_id, event_type, event_timestamp, processed_at
FROM event_log
WHERE event_timestamp > TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 1 HOUR
