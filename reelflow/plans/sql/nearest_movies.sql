-- The 20 movie vectors nearest each user vector by squared Euclidean distance.
WITH d AS (
    SELECT u.user_id, m.movie_id,
           list_sum(list_transform(range(1, len(u.embedding) + 1),
                    lambda i: (u.embedding[i]::DOUBLE - m.embedding[i]::DOUBLE) * (u.embedding[i]::DOUBLE - m.embedding[i]::DOUBLE))) AS distance
    FROM user_factors u CROSS JOIN movie_factors m
), r AS (SELECT row_number() OVER (PARTITION BY user_id ORDER BY distance, movie_id) AS rank, * FROM d)
SELECT user_id, rank::INTEGER AS rank, movie_id, distance FROM r WHERE rank <= 20
