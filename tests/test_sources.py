"""Sources and sinks: JDBC round trip (embedded in-memory Derby), table creation."""

from __future__ import annotations

import os
import uuid

from reelflow.sources import database
from reelflow.tables import read_table


def test_jdbc_round_trip_is_lossless(spark, sf_small):
    url = f"jdbc:derby:memory:rf{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    events = read_table(spark, sf_small, "event_log").select("id", "user_id", "movie_id", "event_type",
                                                            "event_timestamp", "processed_at")
    database.append_jdbc(events, url, "USER_EVENTS", props, column_types="event_type VARCHAR(200)")
    back = database.read_jdbc(spark, url, "USER_EVENTS", key="id", num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    got = sorted(tuple(r) for r in back.select(*events.columns).collect())
    assert got == sorted(tuple(r) for r in events.collect())


def test_topic_batch_reader(spark, sf_small):
    from reelflow.sources.topic import read_topic
    from reelflow.tables import table_path

    topic = read_topic(spark, table_path(sf_small, "event_messages"))
    assert topic.count() == read_table(spark, sf_small, "event_messages").count()


# Lines and messages made up for the tests below, some of them deliberately broken.
LINES = "path string, line_no bigint, line binary"


def test_malformed_messages_decode_to_nulls(spark):
    from pyspark.sql import functions as F

    from reelflow.operators.events import check_event_rows, decode_events

    good = '{"user_id": 1, "movie_id": 2, "event_type": "click", "timestamp": 3}'
    twice = '{"user_id": 9, "user_id": 1, "movie_id": 2, "event_type": "click", "timestamp": 3}'
    bad = [good + " oops", good + good, good.replace('"', "'"), "[" + good + "]", good + ', "w": ' + good, good + "] [" + good,
           good + "}", good + "} x", good + "]", good + ', "v": 1', good + ', {"mark": 1}', good + ', {"mark": 1}] x']
    rows = [(i, "t", 0, v.encode()) for i, v in enumerate([good, good + " \n", twice, *bad])]
    messages = (spark.createDataFrame(rows, "msg_offset bigint, topic string, partition int, value binary")
                .withColumn("broker_ts", F.current_timestamp()))
    assert [r.reason for r in check_event_rows(messages).orderBy("msg_offset").collect()] == [None] * 3 + ["malformed"] * 12
    decoded = [tuple(r)[3:] for r in decode_events(messages).orderBy("msg_offset").collect()]
    assert decoded[0] == decoded[1] == (1, 2, "click", 3) and set(decoded[3:]) == {(None,) * 4}


def made_up_drops(spark, folder, drops):
    """A folder whose only table holds these drops: names with lists of user, film and rating ids."""
    lines = []
    for drop, users, films in drops:
        lines += [(f"{drop}/users.dat", i, f"{u}::F::25::1::1".encode()) for i, u in enumerate(users, 1)]
        lines += [(f"{drop}/movies.dat", i, f"{m}::Film {drop}::War".encode()) for i, m in enumerate(films, 1)]
        lines += [(f"{drop}/ratings.dat", i, f"{u}::{films[0]}::4::1700000000".encode()) for i, u in enumerate(users, 1)]
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/dataset_files.parquet")
    return folder
