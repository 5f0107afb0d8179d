-- API form of the events: ISO text times, microseconds only when non-zero.
SELECT id, user_id, movie_id, event_type,
       strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(event_timestamp) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us(event_timestamp) % 1000000 AS VARCHAR), 6, '0') END AS event_timestamp,
       strftime(processed_at, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(processed_at) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us(processed_at) % 1000000 AS VARCHAR), 6, '0') END AS processed_at
FROM event_log
