-- Every topic message with the first event-log rule it breaks.
WITH m AS (
    SELECT topic, partition, msg_offset, TRY(decode(value)) AS s FROM event_messages
), j AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false) AS ok FROM m
), g AS (
    SELECT *, CASE WHEN ok THEN s END AS js FROM j
), d AS (
    SELECT topic, partition, msg_offset, ok,
           CASE WHEN ok AND json_type(js, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(js, '$.user_id') AS INTEGER) END AS user_id,
           CASE WHEN ok AND json_type(js, '$.movie_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(js, '$.movie_id') AS INTEGER) END AS movie_id,
           CASE WHEN ok AND json_type(js, '$.event_type') = 'VARCHAR'
                THEN json_extract_string(js, '$.event_type') END AS event_type,
           CASE WHEN ok AND json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS BIGINT) END AS ts
    FROM g
), r AS (
    SELECT *, CASE WHEN NOT ok THEN 'malformed'
                   WHEN user_id IS NULL THEN 'null_user_id'
                   WHEN movie_id IS NULL THEN 'null_movie_id'
                   WHEN event_type IS NULL THEN 'null_event_type'
                   WHEN ts IS NULL THEN 'null_timestamp'
                   WHEN ts > 100000000000 OR ts < 0 THEN 'timestamp_out_of_range'
                   WHEN length(event_type) > 50 THEN 'event_type_too_long' END AS reason
    FROM d
)
SELECT topic, partition, msg_offset, reason IS NULL AS valid, reason FROM r
