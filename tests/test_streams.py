"""Streams: same rows as the batch operators, however the topic is split into
micro-batches, and nothing lost or doubled across restarts and replays."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from reelflow.operators.events import checked_events
from reelflow.plans import streams as P
from reelflow.sources.topic import read_topic_stream
from reelflow.streaming import events as S
from reelflow.streaming.sink import BatchSink, run_available
from reelflow.tables import EVENT_MESSAGES, read_table


def _write_topic_files(spark, messages, folder, parts):
    """Split the topic into ``parts`` files, in offset order, one per micro-batch."""
    rows = messages.orderBy("partition", "msg_offset").collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(chunk, EVENT_MESSAGES).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _accepted_bag(spark, messages):
    ok = checked_events(messages).where(F.col("reason").isNull())
    return sorted((r.user_id, r.movie_id, r.event_type, r.timestamp) for r in ok.collect())


def test_event_log_stream_equals_batch_under_any_split(spark, sf_small, tmp_dir):
    messages = read_table(spark, sf_small, "event_messages")
    want = _accepted_bag(spark, messages)
    topic = os.path.join(tmp_dir, "topic")
    _write_topic_files(spark, messages, topic, 5)
    state = os.path.join(tmp_dir, "state")
    stream = read_topic_stream(spark, topic + "/*", max_files_per_trigger=2)
    run_available(S.event_log_stream(stream, f"{state}/tables"), f"{state}/checkpoint")
    log = BatchSink(f"{state}/tables").read(spark, "event_log", S.EVENT_LOG_ROWS)
    got = sorted((r.user_id, r.movie_id, r.event_type, int(r.event_timestamp.timestamp())) for r in log.collect())
    assert got == want
    assert log.select("batch_id").distinct().count() >= 3
    ids = [r.id for r in log.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0
    rejects = BatchSink(f"{state}/tables").read(spark, "rejects", S.REJECT_ROWS)
    assert rejects.count() + log.count() == messages.count()


def test_restart_and_replay_do_not_lose_or_repeat(spark, sf_small, tmp_dir):
    messages = read_table(spark, sf_small, "event_messages")
    topic = os.path.join(tmp_dir, "topic")
    paths = _write_topic_files(spark, messages, topic, 4)
    state = os.path.join(tmp_dir, "state")
    # First run sees half of the topic.
    half = os.path.join(tmp_dir, "visible")
    os.makedirs(half)
    for p in paths[:2]:
        os.symlink(p, os.path.join(half, os.path.basename(p)))
    run_available(S.implicit_ratings_stream(read_topic_stream(spark, half + "/*"), f"{state}/tables"),
                  f"{state}/checkpoint")
    first = BatchSink(f"{state}/tables").read(spark, "ratings", S.RATING_ROWS).count()
    # The rest arrives; the restarted stream continues from its checkpoint.
    for p in paths[2:]:
        os.symlink(p, os.path.join(half, os.path.basename(p)))
    run_available(S.implicit_ratings_stream(read_topic_stream(spark, half + "/*"), f"{state}/tables"),
                  f"{state}/checkpoint")
    sink = BatchSink(f"{state}/tables")
    ratings = sink.read(spark, "ratings", S.RATING_ROWS)
    before = sorted(tuple(r) for r in ratings.drop("batch_id").collect())
    # Forget the last commit: the stream replays that micro-batch.
    commits = sorted(glob.glob(f"{state}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_available(S.implicit_ratings_stream(read_topic_stream(spark, half + "/*"), f"{state}/tables"),
                  f"{state}/checkpoint")
    after = sorted(tuple(r) for r in sink.read(spark, "ratings", S.RATING_ROWS).drop("batch_id").collect())
    assert after == before
    ok = checked_events(messages).where(F.col("reason").isNull() & F.col("event_type").isin("click", "watch"))
    assert len(after) == ok.count() > first > 0
    assert sorted((r[1], r[2], r[3], r[4]) for r in after) == sorted(
        (r.user_id, r.movie_id, 4 if r.event_type == "click" else 5, r.timestamp) for r in ok.collect())


def test_stream_jobs_resume_with_the_same_state(spark, sf_small, tmp_dir):
    state = os.path.join(tmp_dir, "stats")
    first = sorted((tuple(r) for r in P.stream_event_stats(spark, sf_small, state_dir=state).collect()), key=repr)
    again = sorted((tuple(r) for r in P.stream_event_stats(spark, sf_small, state_dir=state).collect()), key=repr)
    assert first == again


def test_hourly_stream_never_exceeds_exact_counts(spark, sf_small, tmp_dir):
    messages = read_table(spark, sf_small, "event_messages")
    topic = os.path.join(tmp_dir, "topic")
    _write_topic_files(spark, messages, topic, 6)
    state = os.path.join(tmp_dir, "hourly")
    as_of = "2027-01-01 00:00:00"
    run_available(S.hourly_views_stream(read_topic_stream(spark, topic + "/*", max_files_per_trigger=1),
                                        f"{state}/tables", as_of), f"{state}/checkpoint")
    got = {r.hour: r.view_count for r in S.hourly_views(spark, f"{state}/tables", as_of).collect()}
    exact = {r.hour: r.view_count for r in P.stream_hourly_views(spark, sf_small).collect()}
    assert set(got) <= set(exact)
    assert all(got[h] <= exact[h] for h in got)


def test_rejects_keep_the_reason(spark, tmp_dir):
    # Made-up topic messages covering the rejection rules.
    values = [b'{"user_id": 1, "movie_id": 2, "event_type": "click", "timestamp": 1700000000}',
              b'oops', b'{"user_id": "7", "movie_id": 2, "event_type": "click", "timestamp": 1}',
              b'{"user_id": 1, "movie_id": 2, "event_type": "click", "timestamp": 1700000000000}',
              b'{"user_id": 1, "movie_id": 2, "event_type": "' + b"x" * 51 + b'", "timestamp": 1}',
              b'{"user_id": 1, "movie_id": 2, "timestamp": 1}', b'\xff\xfe{}']
    rows = [(i, "user-events", 0, None, v) for i, v in enumerate(values)]
    topic = os.path.join(tmp_dir, "topic")
    spark.createDataFrame(rows, EVENT_MESSAGES).withColumn("broker_ts", F.current_timestamp()).write.parquet(topic)
    state = os.path.join(tmp_dir, "state")
    run_available(S.event_log_stream(read_topic_stream(spark, topic), f"{state}/tables"), f"{state}/checkpoint")
    rej = {r.msg_offset: r.reason for r in BatchSink(f"{state}/tables").read(spark, "rejects", S.REJECT_ROWS).collect()}
    assert rej == {1: "malformed", 2: "null_user_id", 3: "timestamp_out_of_range", 4: "event_type_too_long",
                   5: "null_event_type", 6: "malformed"}
    counts = [json.loads(line) for f in glob.glob(f"{state}/tables/_batches/*/*/*.json") for line in open(f)]
    assert counts == [{"accepted": 1, "rejected": 6, "committed_at": counts[0]["committed_at"]}]


def test_trending_stream_over_many_batches_equals_batch_counts(spark, sf_small, tmp_dir):
    messages = read_table(spark, sf_small, "event_messages")
    films = read_table(spark, sf_small, "films")
    topic = os.path.join(tmp_dir, "topic")
    _write_topic_files(spark, messages, topic, 6)
    state = os.path.join(tmp_dir, "trending")
    run_available(S.trending_stream(read_topic_stream(spark, topic + "/*", max_files_per_trigger=1), films,
                                    f"{state}/tables"), f"{state}/checkpoint")
    got = [tuple(r) for r in S.latest_batch(spark, f"{state}/tables", "trending", S.TRENDING_ROWS)
           .orderBy("rank").collect()]
    want = [tuple(r) for r in P.stream_trending(spark, sf_small).orderBy("rank").collect()]
    assert got == want and len(got) == 10
    state2 = os.path.join(tmp_dir, "feed")
    run_available(S.activity_feed_stream(read_topic_stream(spark, topic + "/*", max_files_per_trigger=1), films,
                                         f"{state2}/tables"), f"{state2}/checkpoint")
    feed = [tuple(r) for r in S.activity_feed(spark, f"{state2}/tables").orderBy("rank").collect()]
    assert feed == [tuple(r) for r in P.stream_activity_feed(spark, sf_small).orderBy("rank").collect()]


def test_new_checkpoint_adds_to_existing_output(spark, tmp_dir):
    # Made-up messages: two topics written into the same event log by separate queries.
    value = b'{"user_id": %d, "movie_id": 2, "event_type": "click", "timestamp": 1700000000}'
    root = os.path.join(tmp_dir, "tables")
    for name, users in [("old", [1, 2]), ("new", [3, 4, 5])]:
        topic = os.path.join(tmp_dir, name)
        rows = [(i, name, 0, None, value % u) for i, u in enumerate(users)]
        spark.createDataFrame(rows, EVENT_MESSAGES).withColumn("broker_ts", F.current_timestamp()).write.parquet(topic)
        run_available(S.event_log_stream(read_topic_stream(spark, topic), root), os.path.join(tmp_dir, f"checkpoint-{name}"))
    log = BatchSink(root).read(spark, "event_log", S.EVENT_LOG_ROWS)
    assert sorted(r.user_id for r in log.collect()) == [1, 2, 3, 4, 5]


def test_statistics_add_up_over_batches(spark, sf_small, tmp_dir):
    topic = os.path.join(tmp_dir, "topic")
    _write_topic_files(spark, read_table(spark, sf_small, "event_messages"), topic, 4)
    run_available(S.event_stats_stream(read_topic_stream(spark, topic + "/*", max_files_per_trigger=1), f"{tmp_dir}/tables"),
                  f"{tmp_dir}/checkpoint")
    got = S.latest_batch(spark, f"{tmp_dir}/tables", "event_stats", S.EVENT_STATS).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        map(tuple, P.stream_event_stats(spark, sf_small).collect()), key=repr)
