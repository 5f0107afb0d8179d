-- Ten most active users.
WITH counted AS (SELECT user_id, count(*) AS event_count FROM event_log GROUP BY user_id),
ranked AS (SELECT row_number() OVER (ORDER BY event_count DESC, user_id ASC) AS rank, * FROM counted)
SELECT rank::INTEGER AS rank, user_id, event_count::BIGINT AS event_count FROM ranked WHERE rank <= 10
