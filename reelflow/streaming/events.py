"""Streaming jobs over the event topic.

Every job takes the topic as a streaming DataFrame (Kafka or files, see
``reelflow.sources.topic``), decodes and validates each message with the
batch operators, and writes through a ``BatchSink`` so that restarts and
replayed micro-batches neither lose nor repeat rows.

* ``event_log_stream``        -- accepted messages to the event log, the rest
  to a rejects table.
* ``implicit_ratings_stream`` -- click and watch messages to ratings.
* ``event_stats_stream``      -- per-type totals and exact distinct users and
  movies, from one read of the topic.
* ``trending_stream``         -- the ten most-viewed catalog films.
* ``hourly_views_stream``     -- hourly counts with a 25-hour watermark.
* ``activity_feed_stream``    -- the five latest catalog-film events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.timefmt import as_timestamp, clock_text
from reelflow.operators.events import (FEEDBACK_WEIGHTS, accepted_events, checked_events, feedback_rating, message_id,
                                       to_event_log)
from reelflow.operators.ranking import top_k
from reelflow.streaming.sink import BatchSink

EVENT_LOG_ROWS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()), T.StructField("processed_at", T.TimestampType()),
])
RATING_ROWS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()), T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])
REJECT_ROWS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()), T.StructField("reason", T.StringType()),
])


def accepted(messages: DataFrame) -> DataFrame:
    """Messages the event log accepts, with ``event_timestamp``."""
    return accepted_events(messages).withColumn("event_timestamp", F.timestamp_seconds("timestamp"))


def _split_and_write(sink: BatchSink, batch: DataFrame, batch_id: int, table: str, rows) -> None:
    spark = batch.sparkSession
    if sink.committed(spark, batch_id):
        return
    rows_in = checked_events(batch).persist()
    try:
        counts = rows_in.agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                             F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
        if counts["accepted"] + counts["rejected"] == 0:
            return
        out = rows(rows_in.where(F.col("reason").isNull()))
        sink.write(table, out, batch_id)
        sink.write("rejects", rows_in.where(F.col("reason").isNotNull()).select(*REJECT_ROWS.fieldNames()), batch_id)
        sink.commit(spark, batch_id, {"accepted": counts["accepted"], "rejected": counts["rejected"]})
    finally:
        rows_in.unpersist()


def event_log_stream(messages: DataFrame, root: str):
    """Writer that appends accepted messages to ``<root>/event_log``; rejects to ``<root>/rejects``."""
    sink = BatchSink(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _split_and_write(sink, batch, batch_id, "event_log", lambda ok: to_event_log(ok))

    return messages.writeStream.foreachBatch(handle)


def implicit_ratings_stream(messages: DataFrame, root: str, weights=FEEDBACK_WEIGHTS):
    """Writer that appends one rating per click or watch message to ``<root>/ratings``."""
    sink = BatchSink(root)

    def rows(ok: DataFrame) -> DataFrame:
        fb = ok.where(F.col("event_type").isin(*weights.keys()))
        return fb.select(message_id().alias("id"), F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"),
                         feedback_rating(F.col("event_type"), weights).alias("rating"), "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _split_and_write(sink, batch, batch_id, "ratings", rows)

    return messages.writeStream.foreachBatch(handle)


def _with_all_types(events: DataFrame) -> DataFrame:
    # Every event counts under its own type and under NULL (all types).
    return events.withColumn("event_type", F.explode(F.array(F.col("event_type"), F.lit(None).cast("string"))))


EVENT_STATS = T.StructType([
    T.StructField("event_type", T.StringType()), T.StructField("total_events", T.LongType()),
    T.StructField("unique_users", T.LongType()), T.StructField("unique_movies", T.LongType()),
])


def event_stats_stream(messages: DataFrame, root: str):
    """Writer of events, distinct users and distinct movies per type (and NULL for all types) since the stream began.

    One running count keeps a state entry for each type and for each user and
    movie of a type, so the state grows with users and movies, not with events.
    An entry also holds the times of its first and latest micro-batch: where they
    are equal, the user or movie is new.
    """
    sink = BatchSink(root)
    keys = _with_all_types(accepted(messages)).select("event_type", F.current_timestamp().alias("at"), F.explode(F.array(
        F.struct(F.lit("event").alias("kind"), F.lit(0).cast("bigint").alias("key")),
        F.struct(F.lit("user").alias("kind"), F.col("user_id").cast("bigint").alias("key")),
        F.struct(F.lit("movie").alias("kind"), F.col("movie_id").cast("bigint").alias("key")))).alias("k"))
    seen = keys.groupBy("event_type", "k.kind", "k.key").agg(
        F.count(F.lit(1)).alias("events"), F.min("at").alias("first"), F.max("at").alias("latest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.committed(spark, batch_id):
            return
        new = F.col("first") == F.col("latest")
        changed = batch.groupBy("event_type").agg(
            F.max(F.when(F.col("kind") == "event", F.col("events"))).alias("total_events"),
            F.count_if(new & (F.col("kind") == "user")).alias("unique_users"),
            F.count_if(new & (F.col("kind") == "movie")).alias("unique_movies"))
        stats = (changed.unionByName(sink.previous(spark, "event_stats", EVENT_STATS, batch_id)).groupBy("event_type")
                 .agg(F.max("total_events").alias("total_events"), F.sum("unique_users").alias("unique_users"),
                      F.sum("unique_movies").alias("unique_movies")))
        sink.write("event_stats", stats, batch_id)
        sink.commit(spark, batch_id, {})

    return seen.writeStream.outputMode("update").foreachBatch(handle)


TRENDING_ROWS = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("view_count", T.LongType()),
])


def trending_stream(messages: DataFrame, films: DataFrame, root: str, limit: int = 10):
    """Writer that refreshes the top catalog films after every micro-batch.

    The streaming state is one running count per movie id, emitted in update
    mode: a batch sees only the movies it changed.  Counts never decrease, so
    the new top list comes from the previous top list and the changed
    movies; the work per batch follows the batch, not the catalog.
    """
    sink = BatchSink(root)
    counts = accepted(messages).groupBy("movie_id").agg(F.count(F.lit(1)).alias("view_count"))
    catalog = films.select(F.col("id"), "title")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.committed(spark, batch_id):
            return
        changed = batch.select(F.col("movie_id").cast("bigint").alias("id"), "view_count").join(catalog, "id")
        previous = sink.previous(spark, "trending", TRENDING_ROWS, batch_id).select("id", "title", "view_count")
        kept = previous.join(changed.select("id"), "id", "left_anti")
        top = top_k(changed.unionByName(kept), [F.desc("view_count"), F.asc("id")], limit)
        sink.write("trending", top.select(F.col("rank").cast("int"), "id", "title", "view_count"), batch_id)
        sink.commit(spark, batch_id, {"rows": limit})

    return counts.writeStream.outputMode("update").foreachBatch(handle)


def latest_batch(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest committed batch of a table."""
    return BatchSink(root).latest(spark, name, schema)


HOUR_ROWS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("view_count", T.LongType())])


def hourly_views_stream(messages: DataFrame, root: str, as_of: str | Column, lateness: str = "25 hours"):
    """Writer of updated hourly counts; events at or after ``as_of`` are ignored.

    Hours older than the watermark (``lateness`` behind the latest event
    time) are dropped from the state and keep their counts. Each micro-batch
    writes all hours, one small row each, so reports read a single batch.
    """
    sink = BatchSink(root)
    events = accepted(messages).where(F.col("event_timestamp") < as_timestamp(as_of))
    hourly = (events.withWatermark("event_timestamp", lateness)
              .groupBy(F.window("event_timestamp", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("view_count"))
              .select(F.col("w.start").alias("hour"), "view_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.committed(spark, batch_id):
            return
        hours = (batch.unionByName(sink.previous(spark, "hourly", HOUR_ROWS, batch_id))
                 .groupBy("hour").agg(F.max("view_count").alias("view_count")))
        sink.write("hourly", hours, batch_id)
        sink.commit(spark, batch_id, {})

    return hourly.writeStream.outputMode("update").foreachBatch(handle)


def hourly_views(spark: SparkSession, root: str, as_of: str | Column, hours: int = 24) -> DataFrame:
    """Hourly counts in ``[as_of - hours, as_of)`` from the stream's output."""
    end = as_timestamp(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    return latest_batch(spark, root, "hourly", HOUR_ROWS).where((F.col("hour") >= start) & (F.col("hour") < end))


FEED_ROWS = T.StructType([
    T.StructField("event_timestamp", T.TimestampType()), T.StructField("broker_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("movie_title", T.StringType()),
    T.StructField("event_type", T.StringType()),
])


def feed_order() -> list[Column]:
    """Newest first: event time, then broker time, partition and offset."""
    return [F.desc("event_timestamp"), F.desc("broker_ts"), F.desc("partition"), F.desc("msg_offset")]


def activity_feed_stream(messages: DataFrame, films: DataFrame, root: str, limit: int = 5):
    """Writer that keeps the ``limit`` latest catalog-film events after every micro-batch.

    Each batch merges its own top events with the previous batch's feed.
    """
    sink = BatchSink(root)
    catalog = films.select(F.col("id").alias("movie_id"), F.col("title").alias("movie_title"))
    events = accepted(messages).withColumn("movie_id", F.col("movie_id").cast("bigint")).join(catalog, "movie_id")
    events = events.select("event_timestamp", "broker_ts", "partition", "msg_offset",
                           F.col("user_id").cast("bigint"), "movie_title", "event_type")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sink.committed(spark, batch_id):
            return
        prior = sink.previous(spark, "feed", FEED_ROWS, batch_id)
        candidates = top_k(batch, feed_order(), limit).drop("rank").unionByName(prior)
        sink.write("feed", top_k(candidates, feed_order(), limit).drop("rank"), batch_id)
        sink.commit(spark, batch_id, {"rows": limit})

    return events.writeStream.foreachBatch(handle)


def activity_feed(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    feed = latest_batch(spark, root, "feed", FEED_ROWS)
    ranked = top_k(feed, feed_order(), limit)
    return ranked.select(F.col("rank").cast("int"), "user_id", "movie_title", "event_type",
                         clock_text(F.col("event_timestamp")).alias("timestamp"))

