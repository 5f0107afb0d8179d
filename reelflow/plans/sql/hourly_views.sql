-- Events per UTC hour from 24 hours before 2027-01-01 00:00 UTC on.
SELECT date_trunc('hour', event_timestamp) AS hour,
       strftime(date_trunc('hour', event_timestamp), '%H:%M') AS label,
       count(*)::BIGINT AS view_count
FROM event_log
WHERE event_timestamp >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1, 2
