-- Events per type over the whole log, types exactly as stored.
SELECT event_type, count(*)::BIGINT AS event_count
FROM event_log
GROUP BY event_type
