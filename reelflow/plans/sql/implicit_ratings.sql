-- One implicit rating per click (4 stars) or watch (5 stars) event.
SELECT id AS event_id, user_id, movie_id,
       CASE event_type WHEN 'click' THEN 4 WHEN 'watch' THEN 5 END::INTEGER AS rating,
       CAST(floor(epoch_us(event_timestamp) / 1000000) AS BIGINT) AS timestamp,
       CAST(floor(epoch_us(event_timestamp) / 1000000) AS BIGINT) * 1000 AS timestamp_ms
FROM event_log
WHERE event_type IN ('click', 'watch')
