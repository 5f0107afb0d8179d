-- What becomes of every accepted line when all data drops are added to the accounts, films and ratings that are there.
WITH l AS (
    SELECT split_part(path, '/', 1) AS drop_name, split_part(path, '/', 2) AS file, line_no,
           array_to_string(list_transform(range(0, octet_length(line)),
                                 lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS raw
    FROM dataset_files WHERE suffix(path, '.dat')
), s AS (
    SELECT drop_name, file, line_no, string_split(CASE WHEN suffix(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END, '::') AS f
    FROM l WHERE raw <> '' AND raw <> chr(13)
), n AS (  -- whole numbers of each field, NULL for other text
    SELECT drop_name, file, line_no, len(f) AS fields,
           list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS v
    FROM s
), small AS (
    SELECT *, list_transform(v, lambda x: x BETWEEN -2147483648 AND 2147483647) AS fits FROM n
), good AS (
    SELECT drop_name, file, line_no, v[1] AS id FROM small
    WHERE (file = 'users.dat' AND fields = 5 AND fits[1] AND fits[3] AND fits[4])
       OR (file = 'movies.dat' AND fields = 3 AND fits[1])
       OR (file = 'ratings.dat' AND fields = 4 AND fits[1] AND fits[2] AND fits[3] AND v[4] IS NOT NULL)
), accepted AS (
    SELECT * FROM good
    QUALIFY file = 'ratings.dat' OR line_no = min(line_no) OVER (PARTITION BY drop_name, file, id)
), known AS (
    SELECT *, file <> 'ratings.dat' AND (
        drop_name > min(drop_name) OVER (PARTITION BY file, id)
        OR (file = 'users.dat' AND (id IN (SELECT id FROM accounts)
                                    OR 'user' || id IN (SELECT username FROM accounts WHERE username IS NOT NULL)))
        OR (file = 'movies.dat' AND id IN (SELECT id FROM films))) AS kept,
        row_number() OVER (PARTITION BY file ORDER BY drop_name, line_no) AS place
    FROM accepted
)
SELECT drop_name AS drop, split_part(file, '.', 1) AS table_name, line_no,
       CASE WHEN file = 'ratings.dat' THEN place + (SELECT coalesce(max(id), 0) FROM star_ratings) ELSE id END::BIGINT AS id,
       CASE WHEN kept THEN 'kept' ELSE 'added' END AS outcome
FROM known
