-- Well-formed lines of every movies.dat (Latin-1, '::'-separated, 3 fields).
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
)
SELECT path, line_no, id, title, genres FROM p WHERE n = 3 AND id IS NOT NULL
