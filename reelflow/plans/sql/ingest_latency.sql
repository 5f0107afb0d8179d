-- Mean seconds from event time to processing time in the last hour.
SELECT count(*)::BIGINT AS events,
       avg((epoch_us(processed_at) - epoch_us(event_timestamp))::DOUBLE / 1e6) AS avg_latency_seconds
FROM event_log
WHERE processed_at > TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 1 HOUR
