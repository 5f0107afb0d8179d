-- Consecutive ratings keys for click and watch events after the largest rating id.
SELECT id AS event_id,
       ((SELECT coalesce(max(id), 0) FROM star_ratings) + row_number() OVER (ORDER BY id))::BIGINT AS rating_id
FROM event_log
WHERE event_type IN ('click', 'watch')
