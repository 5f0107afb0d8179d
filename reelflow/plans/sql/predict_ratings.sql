-- Dot-product prediction for every rating whose user and movie have vectors.
SELECT r.id, r.user_id, r.movie_id, r.rating,
       list_sum(list_transform(range(1, len(u.embedding) + 1),
                lambda i: u.embedding[i]::DOUBLE * m.embedding[i]::DOUBLE)) AS prediction
FROM star_ratings r
JOIN user_factors u ON u.user_id = r.user_id
JOIN movie_factors m ON m.movie_id = r.movie_id
