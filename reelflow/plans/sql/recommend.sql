-- Nearest catalog movies of every user vector, renumbered without gaps.
WITH d AS (
    SELECT u.user_id, m.movie_id,
           list_sum(list_transform(range(1, len(u.embedding) + 1),
                    lambda i: (u.embedding[i]::DOUBLE - m.embedding[i]::DOUBLE) * (u.embedding[i]::DOUBLE - m.embedding[i]::DOUBLE))) AS distance
    FROM user_factors u CROSS JOIN movie_factors m
), r AS (SELECT row_number() OVER (PARTITION BY user_id ORDER BY distance, movie_id) AS hit, * FROM d),
kept AS (
    SELECT r.user_id, r.hit, r.movie_id, f.title, f.genres, f.poster_url, r.distance
    FROM r JOIN films f ON f.id = r.movie_id
    WHERE r.hit <= 20
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY hit)::INTEGER AS rank,
       movie_id, title, genres, poster_url, distance
FROM kept
