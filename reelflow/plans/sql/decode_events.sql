-- Topic messages decoded into four typed fields: a field is set only when
-- the message is a UTF-8 JSON object and the key holds a value of the right
-- JSON type and range.
WITH m AS (
    SELECT topic, partition, msg_offset, TRY(decode(value)) AS s FROM event_messages
), j AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false) AS ok FROM m
), g AS (
    SELECT *, CASE WHEN ok THEN s END AS js FROM j
)
SELECT topic, partition, msg_offset,
       CASE WHEN ok AND json_type(js, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(js, '$.user_id') AS INTEGER) END AS user_id,
       CASE WHEN ok AND json_type(js, '$.movie_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(js, '$.movie_id') AS INTEGER) END AS movie_id,
       CASE WHEN ok AND json_type(js, '$.event_type') = 'VARCHAR'
            THEN json_extract_string(js, '$.event_type') END AS event_type,
       CASE WHEN ok AND json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS BIGINT) END AS timestamp
FROM g
