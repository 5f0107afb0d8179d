-- Data lines of every movies.csv, columns found by the header row.
WITH l AS (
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
)
SELECT path, line_no, movie_id, poster_url FROM d WHERE movie_id IS NOT NULL
