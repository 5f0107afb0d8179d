-- The event log as CSV text fields.
SELECT CAST(id AS VARCHAR) AS id, CAST(user_id AS VARCHAR) AS user_id, CAST(movie_id AS VARCHAR) AS movie_id,
       event_type,
       CASE WHEN event_timestamp IS NULL THEN NULL
            WHEN epoch_us(event_timestamp) % 1000000 = 0 THEN strftime(event_timestamp, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(event_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0') END AS event_timestamp,
       CASE WHEN processed_at IS NULL THEN NULL
            WHEN epoch_us(processed_at) % 1000000 = 0 THEN strftime(processed_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(processed_at, '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(processed_at) % 1000000 AS VARCHAR), 6, '0'), '0') END AS processed_at,
       CASE WHEN created_at IS NULL THEN NULL
            WHEN epoch_us(created_at) % 1000000 = 0 THEN strftime(created_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(created_at, '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(created_at) % 1000000 AS VARCHAR), 6, '0'), '0') END AS created_at
FROM event_log
