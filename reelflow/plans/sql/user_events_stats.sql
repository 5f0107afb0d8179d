-- Per-type statistics view.
SELECT event_type,
       count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       count(DISTINCT movie_id)::BIGINT AS unique_movies,
       min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event
FROM event_log
GROUP BY event_type
