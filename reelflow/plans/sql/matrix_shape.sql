-- Size of the rating matrix used for training.
SELECT count(DISTINCT user_id)::BIGINT AS num_users, count(DISTINCT movie_id)::BIGINT AS num_movies,
       count(*)::BIGINT AS num_ratings
FROM star_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
