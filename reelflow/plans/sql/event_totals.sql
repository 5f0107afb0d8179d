-- Dashboard totals over the whole log.
SELECT count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS total_users,
       count(DISTINCT movie_id)::BIGINT AS total_movies
FROM event_log
