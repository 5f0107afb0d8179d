-- The five latest accepted messages about catalog films.
WITH m AS (
    SELECT topic, partition, msg_offset, broker_ts, TRY(decode(value)) AS s FROM event_messages
), j AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false) AS ok FROM m
), g AS (
    SELECT *, CASE WHEN ok THEN s END AS js FROM j
), d AS (
    SELECT topic, partition, msg_offset, broker_ts, ok,
           CASE WHEN json_type(js, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(js, '$.user_id') AS INTEGER) END AS user_id,
           CASE WHEN json_type(js, '$.movie_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(js, '$.movie_id') AS INTEGER) END AS movie_id,
           CASE WHEN json_type(js, '$.event_type') = 'VARCHAR' THEN json_extract_string(js, '$.event_type') END AS event_type,
           CASE WHEN json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS BIGINT) END AS ts
    FROM g
), acc AS (
    SELECT topic, partition, msg_offset, broker_ts, user_id, movie_id, event_type, ts,
           make_timestamptz(ts * 1000000) AS event_timestamp
    FROM d
    WHERE ok AND user_id IS NOT NULL AND movie_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
      AND ts >= 0 AND ts <= 100000000000 AND length(event_type) <= 50
), ranked AS (
    SELECT row_number() OVER (ORDER BY a.event_timestamp DESC, a.broker_ts DESC, a.partition DESC, a.msg_offset DESC) AS rank,
           a.user_id, f.title AS movie_title, a.event_type, a.event_timestamp
    FROM acc a JOIN films f ON f.id = a.movie_id
)
SELECT rank::INTEGER AS rank, user_id::BIGINT AS user_id, movie_title, event_type,
       strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM ranked WHERE rank <= 5
