-- Movies of every drop with the smallest poster URL of the same drop's CSV.
WITH ml AS (
    SELECT path, line_no, array_to_string(list_transform(range(0, octet_length(line)),
                                 lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS raw
    FROM dataset_files WHERE suffix(path, '/movies.dat')
), mt AS (
    SELECT path, line_no, CASE WHEN suffix(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS text
    FROM ml
), ms AS (
    SELECT *, string_split(text, '::') AS mf FROM mt WHERE text <> ''
), movies AS (
    SELECT split_part(path, '/', 1) AS drop_name,
           CASE WHEN regexp_full_match(mf[1], '[+-]?[0-9]+') THEN TRY_CAST(mf[1] AS INTEGER) END AS id,
           mf[2] AS title, mf[3] AS genres, len(mf) AS n
    FROM ms
), l AS (
    SELECT path, line_no, TRY(decode(line)) AS raw FROM dataset_files WHERE suffix(path, '/movies.csv')
), t AS (
    SELECT path, line_no, CASE WHEN suffix(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS text
    FROM l
), c AS (
    SELECT path, line_no,
           list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda x: CASE WHEN length(x) >= 2 AND prefix(x, '"') AND suffix(x, '"')
                                         THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
    FROM t WHERE text <> ''
), h AS (
    SELECT path, list_position(f, 'movie_id') AS mi, list_position(f, 'poster_url') AS pi FROM c WHERE line_no = 1
), d AS (
    SELECT c.path, c.line_no,
           CASE WHEN regexp_full_match(c.f[h.mi], '[+-]?[0-9]+') THEN TRY_CAST(c.f[h.mi] AS INTEGER) END AS movie_id,
           nullif(c.f[h.pi], '') AS poster_url
    FROM c JOIN h ON h.path = c.path
    WHERE c.line_no > 1
), best AS (
    SELECT split_part(path, '/', 1) AS drop_name, movie_id, min(poster_url) AS poster_url
    FROM d WHERE movie_id IS NOT NULL AND poster_url IS NOT NULL GROUP BY 1, 2
)
SELECT m.drop_name AS drop, m.id, m.title, m.genres,
       coalesce(b.poster_url, 'https://image.tmdb.org/t/p/w500/q6y0Go1tsGEsmtFryDOJo3dEmqu.jpg') AS poster_url
FROM movies m LEFT JOIN best b ON b.drop_name = m.drop_name AND b.movie_id = m.id
WHERE m.n = 3 AND m.id IS NOT NULL
