"""Streaming jobs over the ``event_messages`` topic table.

Each job reads the topic as a stream from the earliest message, processes
everything available and stops; its state (checkpoints and output tables)
lives in ``state_dir``.  Running a job again with the same ``state_dir``
resumes from the checkpoint: only new messages are processed and nothing
is counted twice.  Production deployments point ``read_topic_stream`` at
Kafka and use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.activity import REPORT_AS_OF
from reelflow.session import new_run_dir
from reelflow.sources.topic import read_topic_stream
from reelflow.streaming import events as S
from reelflow.streaming.sink import BatchSink, run_available
from reelflow.tables import read_table


def topic_source(data_dir: str) -> str:
    """A glob that matches exactly the topic table's file (or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/event_messages.parq[u]et"


def _stream(spark: SparkSession, data_dir: str):
    return read_topic_stream(spark, topic_source(data_dir))


def stream_event_log(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the topic into the event log; return the log's rows."""
    state = state_dir or new_run_dir(spark, "stream_event_log")
    run_available(S.event_log_stream(_stream(spark, data_dir), f"{state}/tables"), f"{state}/checkpoint")
    return BatchSink(f"{state}/tables").read(spark, "event_log", S.EVENT_LOG_ROWS).drop("batch_id")


def stream_implicit_ratings(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream click and watch messages into implicit ratings; return the ratings."""
    state = state_dir or new_run_dir(spark, "stream_implicit_ratings")
    run_available(S.implicit_ratings_stream(_stream(spark, data_dir), f"{state}/tables"), f"{state}/checkpoint")
    return BatchSink(f"{state}/tables").read(spark, "ratings", S.RATING_ROWS).drop("batch_id")


def stream_event_stats(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-type and overall event counts with exact distinct users and movies."""
    state = state_dir or new_run_dir(spark, "stream_event_stats")
    run_available(S.event_stats_stream(_stream(spark, data_dir), f"{state}/tables"), f"{state}/checkpoint")
    return S.latest_batch(spark, f"{state}/tables", "event_stats", S.EVENT_STATS)


def stream_trending(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The ten most-viewed catalog films, kept current by the stream."""
    state = state_dir or new_run_dir(spark, "stream_trending")
    films = read_table(spark, data_dir, "films")
    run_available(S.trending_stream(_stream(spark, data_dir), films, f"{state}/tables"), f"{state}/checkpoint")
    return S.latest_batch(spark, f"{state}/tables", "trending", S.TRENDING_ROWS)


def stream_hourly_views(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF,
                        state_dir: str | None = None) -> DataFrame:
    """Hourly counts of the 24 hours before ``as_of``, kept current by the stream."""
    state = state_dir or new_run_dir(spark, "stream_hourly_views")
    run_available(S.hourly_views_stream(_stream(spark, data_dir), f"{state}/tables", as_of), f"{state}/checkpoint")
    return S.hourly_views(spark, f"{state}/tables", as_of).select("hour", F.col("view_count").cast("bigint"))


def stream_activity_feed(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The five latest catalog-film events, kept current by the stream."""
    state = state_dir or new_run_dir(spark, "stream_activity_feed")
    films = read_table(spark, data_dir, "films")
    run_available(S.activity_feed_stream(_stream(spark, data_dir), films, f"{state}/tables"), f"{state}/checkpoint")
    return S.activity_feed(spark, f"{state}/tables")
