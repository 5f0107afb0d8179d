-- Every .dat line the import rejects, with the first reason.
SELECT * FROM (
WITH l AS (
    SELECT path, line_no, array_to_string(list_transform(range(0, octet_length(line)),
                                 lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS raw
    FROM dataset_files WHERE suffix(path, '/users.dat')
), t AS (
    SELECT path, line_no, split_part(path, '/', 1) AS drop_name,
           CASE WHEN suffix(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS text
    FROM l
), s AS (
    SELECT *, string_split(text, '::') AS f FROM t WHERE text <> ''
), p AS (
    SELECT path, line_no, drop_name, text, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id, f[2] AS gender, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS occupation, f[5] AS zip
    FROM s
), r AS (
    SELECT *, CASE WHEN n <> 5 THEN 'field_count' WHEN NOT (id IS NOT NULL AND age IS NOT NULL AND occupation IS NOT NULL) THEN 'not_integer' END AS bad FROM p
), j AS (
    SELECT *, CASE WHEN bad IS NULL AND line_no > min(CASE WHEN bad IS NULL THEN line_no END) OVER (PARTITION BY path, id) THEN 'repeated_id' END AS rep FROM r
)
SELECT path, line_no, text AS line, coalesce(bad, rep) AS reason FROM j WHERE coalesce(bad, rep) IS NOT NULL
)
UNION ALL
SELECT * FROM (
WITH l AS (
    SELECT path, line_no, array_to_string(list_transform(range(0, octet_length(line)),
                                 lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS raw
    FROM dataset_files WHERE suffix(path, '/movies.dat')
), t AS (
    SELECT path, line_no, split_part(path, '/', 1) AS drop_name,
           CASE WHEN suffix(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS text
    FROM l
), s AS (
    SELECT *, string_split(text, '::') AS f FROM t WHERE text <> ''
), p AS (
    SELECT path, line_no, drop_name, text, len(f) AS n, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id, f[2] AS title, f[3] AS genres
    FROM s
), r AS (
    SELECT *, CASE WHEN n <> 3 THEN 'field_count' WHEN NOT (id IS NOT NULL) THEN 'not_integer' END AS bad FROM p
), j AS (
    SELECT *, CASE WHEN bad IS NULL AND line_no > min(CASE WHEN bad IS NULL THEN line_no END) OVER (PARTITION BY path, id) THEN 'repeated_id' END AS rep FROM r
)
SELECT path, line_no, text AS line, coalesce(bad, rep) AS reason FROM j WHERE coalesce(bad, rep) IS NOT NULL
)
UNION ALL
SELECT * FROM (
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
), r AS (
    SELECT *, CASE WHEN n <> 4 THEN 'field_count' WHEN NOT (user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL) THEN 'not_integer' END AS bad FROM p
), j AS (
    SELECT *, NULL AS rep FROM r
)
SELECT path, line_no, text AS line, coalesce(bad, rep) AS reason FROM j WHERE coalesce(bad, rep) IS NOT NULL
)
