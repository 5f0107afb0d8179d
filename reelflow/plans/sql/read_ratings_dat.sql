-- Well-formed lines of every ratings.dat (Latin-1, '::'-separated, 4 integer fields).
WITH l AS (
    SELECT path, line_no, array_to_string(list_transform(range(0, octet_length(line)),
                                 lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS raw
    FROM dataset_files WHERE suffix(path, '/ratings.dat')
), t AS (
    SELECT path, line_no, split_part(path, '/', 1) AS drop_name,
           CASE WHEN suffix(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS text
    FROM l
), s AS (
    SELECT *, string_split(text, '::') AS f FROM t WHERE text <> ''
), p AS (
    SELECT path, line_no, drop_name, text, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS movie_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS rating, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS timestamp
    FROM s
)
SELECT path, line_no, user_id, movie_id, rating, timestamp
FROM p WHERE n = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
