-- The 20 movie vectors with the largest dot product with each user vector.
WITH d AS (
    SELECT u.user_id, m.movie_id,
           list_sum(list_transform(range(1, len(u.embedding) + 1),
                    lambda i: u.embedding[i]::DOUBLE * m.embedding[i]::DOUBLE)) AS score
    FROM user_factors u CROSS JOIN movie_factors m
), r AS (SELECT row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank, * FROM d)
SELECT user_id, rank::INTEGER AS rank, movie_id, score FROM r WHERE rank <= 20
