-- Events processed per minute after 2026-12-31 23:00 UTC, newest minute first.
WITH per_minute AS (
    SELECT date_trunc('minute', processed_at) AS minute, count(*) AS events
    FROM event_log
    WHERE processed_at > TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 1 HOUR
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY minute DESC)::INTEGER AS rank, minute, events::BIGINT AS events
FROM per_minute
