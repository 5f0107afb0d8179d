-- The gateway's admission rule: a JSON object with the keys user_id and
-- movie_id; admitted events take the receive time in whole seconds.
WITH m AS (
    SELECT topic, partition, msg_offset, broker_ts, TRY(decode(value)) AS s FROM event_messages
), j AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false) AS ok FROM m
), g AS (
    SELECT *, CASE WHEN ok THEN s END AS js FROM j
), r AS (
    SELECT *, CASE WHEN NOT ok THEN 'not_json'
                   WHEN NOT list_contains(json_keys(js), 'user_id') THEN 'no_user_id'
                   WHEN NOT list_contains(json_keys(js), 'movie_id') THEN 'no_movie_id' END AS reason
    FROM g
)
SELECT topic, partition, msg_offset, reason IS NULL AS admitted, reason,
       CASE WHEN reason IS NULL AND json_type(js, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(js, '$.user_id') AS INTEGER) END AS user_id,
       CASE WHEN reason IS NULL AND json_type(js, '$.movie_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(js, '$.movie_id') AS INTEGER) END AS movie_id,
       CASE WHEN reason IS NULL AND json_type(js, '$.event_type') = 'VARCHAR'
            THEN json_extract_string(js, '$.event_type') END AS event_type,
       CASE WHEN reason IS NULL THEN CAST(floor(epoch_us(broker_ts) / 1000000) AS BIGINT) END AS timestamp
FROM r
