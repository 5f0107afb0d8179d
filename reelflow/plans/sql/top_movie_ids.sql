-- Ten movie ids with the most interactions, catalog not consulted.
WITH counted AS (SELECT movie_id, count(*) AS interaction_count FROM event_log GROUP BY movie_id),
ranked AS (SELECT row_number() OVER (ORDER BY interaction_count DESC, movie_id ASC) AS rank, * FROM counted)
SELECT rank::INTEGER AS rank, movie_id, interaction_count::BIGINT AS interaction_count FROM ranked WHERE rank <= 10
