-- Nearest-movie hits with catalog fields; hits missing from the catalog drop out.
WITH d AS (
    SELECT u.user_id, m.movie_id,
           list_sum(list_transform(range(1, len(u.embedding) + 1),
                    lambda i: (u.embedding[i]::DOUBLE - m.embedding[i]::DOUBLE) * (u.embedding[i]::DOUBLE - m.embedding[i]::DOUBLE))) AS distance
    FROM user_factors u CROSS JOIN movie_factors m
), r AS (SELECT row_number() OVER (PARTITION BY user_id ORDER BY distance, movie_id) AS rank, * FROM d)
SELECT r.user_id, r.rank::INTEGER AS rank, r.movie_id, f.title, f.genres, f.poster_url
FROM r JOIN films f ON f.id = r.movie_id
WHERE r.rank <= 20
