-- Mean squared error of the published vectors on the stored ratings.
WITH p AS (
    SELECT r.rating,
           list_sum(list_transform(range(1, len(u.embedding) + 1),
                    lambda i: u.embedding[i]::DOUBLE * m.embedding[i]::DOUBLE)) AS prediction
    FROM star_ratings r
    JOIN user_factors u ON u.user_id = r.user_id
    JOIN movie_factors m ON m.movie_id = r.movie_id
    WHERE r.rating IS NOT NULL
)
SELECT count(*)::BIGINT AS n, avg((rating - prediction) * (rating - prediction)) AS mse FROM p
