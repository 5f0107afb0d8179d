"""Dashboard and inspection analytics over the event log.

Every function takes the event log (and, where titles are shown, the film
catalog) as DataFrames and returns a DataFrame.  Counting happens before
joining the catalog, so a popular film costs one partial aggregate per
partition, and top-k reports never sort the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.text import DEFAULT_POSTER_URL, cut_label, empty_to_default
from reelflow.functions.timefmt import as_timestamp, clock_text, hour_label, iso_text
from reelflow.operators.ranking import number_rows, top_k, top_k_per_group
from reelflow.session import work_root

# Label of the placeholder bar shown when no film has events ("no data yet").
NO_DATA_LABEL = "Chưa có dữ liệu"


def _hours_before(as_of: str | Column, hours: int) -> Column:
    return as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Events per type, types exactly as stored."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def user_events_stats(events: DataFrame) -> DataFrame:
    """Per type: events, distinct users and movies, first and last event time."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("movie_id").alias("unique_movies"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )


def event_totals(events: DataFrame) -> DataFrame:
    """One row: events, distinct users, distinct movies (0 for an empty log)."""
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("total_users"),
        F.countDistinct("movie_id").alias("total_movies"),
    )


def movie_counts(events: DataFrame) -> DataFrame:
    """Events per movie id, every type and time."""
    return events.groupBy("movie_id").agg(F.count(F.lit(1)).alias("view_count"))


def trending_from_counts(counted: DataFrame, films: DataFrame, limit: int = 10) -> DataFrame:
    """Top catalog films from per-movie counts (``movie_id, view_count``)."""
    joined = counted.withColumnRenamed("movie_id", "id").join(films.select("id", "title", "poster_url", "genres"), "id")
    ranked = top_k(joined, [F.desc("view_count"), F.asc("id")], limit)
    return ranked.select(
        F.col("rank").cast("int"), "id", "title",
        empty_to_default(F.col("poster_url"), DEFAULT_POSTER_URL).alias("poster_url"),
        "genres", "view_count")


def trending_movies(events: DataFrame, films: DataFrame, limit: int = 10) -> DataFrame:
    """Catalog films with the most events, ties to the lower id."""
    return trending_from_counts(movie_counts(events), films, limit)


def chart_from_trending(top: DataFrame) -> DataFrame:
    """Bar series of a top-film list, least viewed first, titles cut to 30 characters.

    With no film the series is a single placeholder bar of 0.
    """
    # At most ``limit`` rows reach this window.
    bars = top.select(
        (F.count(F.lit(1)).over(Window.partitionBy()) - F.col("rank") + 1).cast("int").alias("position"),
        cut_label(F.col("title")).alias("label"),
        F.col("view_count").alias("value"))
    spark = top.sparkSession
    placeholder = spark.range(1).select(F.lit(1).cast("int").alias("position"), F.lit(NO_DATA_LABEL).alias("label"),
                                        F.lit(0).cast("bigint").alias("value"))
    return bars.unionByName(placeholder.where(bars.agg(F.count(F.lit(1))).scalar() == 0))


def top_movies_chart(events: DataFrame, films: DataFrame, limit: int = 10) -> DataFrame:
    """Bar-chart series of the ten most viewed catalog films."""
    return chart_from_trending(trending_movies(events, films, limit))


def hourly_views(events: DataFrame, as_of: str | Column, hours: int = 24) -> DataFrame:
    """Events per UTC hour from ``as_of - hours`` on (no upper bound)."""
    recent = events.filter(F.col("event_timestamp") >= _hours_before(as_of, hours))
    return (recent.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("view_count"))
            .select("hour", hour_label(F.col("hour")).alias("label"), "view_count"))


def processing_rate(events: DataFrame, as_of: str | Column, hours: int = 1) -> DataFrame:
    """Events processed per minute after ``as_of - hours``, newest minute first."""
    recent = events.filter(F.col("processed_at") > _hours_before(as_of, hours))
    per_minute = (recent.groupBy(F.date_trunc("minute", "processed_at").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("events")))
    # One row per minute of the window: a small, aggregated input.
    ranked = per_minute.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("minute"))))
    return ranked.select(F.col("rank").cast("int"), "minute", "events")


def ingest_latency(events: DataFrame, as_of: str | Column, hours: int = 1) -> DataFrame:
    """Mean seconds from event time to processing time over the recent rows."""
    recent = events.filter(F.col("processed_at") > _hours_before(as_of, hours))
    lag = (F.unix_micros("processed_at") - F.unix_micros("event_timestamp")).cast("double") / 1e6
    return recent.agg(F.count(F.lit(1)).alias("events"), F.avg(lag).alias("avg_latency_seconds"))


def top_users(events: DataFrame, limit: int = 10) -> DataFrame:
    counted = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    ranked = top_k(counted, [F.desc("event_count"), F.asc("user_id")], limit)
    return ranked.select(F.col("rank").cast("int"), "user_id", "event_count")


def top_movie_ids(events: DataFrame, limit: int = 10) -> DataFrame:
    counted = events.groupBy("movie_id").agg(F.count(F.lit(1)).alias("interaction_count"))
    ranked = top_k(counted, [F.desc("interaction_count"), F.asc("movie_id")], limit)
    return ranked.select(F.col("rank").cast("int"), "movie_id", "interaction_count")


def events_with_movies(events: DataFrame, films: DataFrame) -> DataFrame:
    """Events of catalog films with the film's title and genres."""
    return (events.join(films.select(F.col("id").alias("movie_id"), "title", "genres"), "movie_id")
            .select("id", "user_id", "movie_id", "event_type", "event_timestamp", "title", "genres"))


def recent_events(events: DataFrame, limit_count: int = 10) -> DataFrame:
    """Latest processed events, ties to the higher id."""
    ranked = top_k(events, [F.desc("processed_at"), F.desc("id")], limit_count)
    return ranked.select(F.col("rank").cast("int"), "id", "user_id", "movie_id", "event_type",
                         "event_timestamp", "processed_at")


def user_history(events: DataFrame, user_id: int, limit_count: int = 100) -> DataFrame:
    """One user's latest events by event time."""
    mine = events.filter(F.col("user_id") == F.lit(user_id))
    ranked = top_k(mine, [F.desc("event_timestamp"), F.desc("id")], limit_count)
    return ranked.select(F.col("rank").cast("int"), "id", "movie_id", "event_type", "event_timestamp")


def history_per_user(events: DataFrame, n: int = 100) -> DataFrame:
    """The latest ``n`` events of every user at once."""
    ranked = top_k_per_group(events, ["user_id"], [F.desc("event_timestamp"), F.desc("id")], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "id", "movie_id", "event_type", "event_timestamp")


def activity_feed(events: DataFrame, films: DataFrame, limit: int = 5) -> DataFrame:
    """The latest events of catalog films with title and formatted time."""
    joined = events.select("id", "user_id", "movie_id", "event_type", "event_timestamp").join(
        films.select(F.col("id").alias("movie_id"), F.col("title").alias("movie_title")), "movie_id")
    ranked = top_k(joined, [F.desc("event_timestamp"), F.desc("id")], limit)
    return ranked.select(F.col("rank").cast("int"), "user_id", "movie_title", "event_type",
                         clock_text(F.col("event_timestamp")).alias("timestamp"))


def events_since(events: DataFrame, as_of: str | Column, hours: int = 1) -> DataFrame:
    """Events after ``as_of - hours`` (no upper bound), newest first."""
    recent = events.filter(F.col("event_timestamp") > _hours_before(as_of, hours))
    numbered = number_rows(recent, [F.desc("event_timestamp"), F.desc("id")], "rank")
    return numbered.select(F.col("rank").cast("int"), "id", "user_id", "movie_id", "event_type",
                           "event_timestamp", "processed_at")


def events_of_user(events: DataFrame, user_id: int) -> DataFrame:
    return events.filter(F.col("user_id") == F.lit(user_id)).select(
        "id", "user_id", "movie_id", "event_type", "event_timestamp", "processed_at", "created_at")


def event_view(events: DataFrame) -> DataFrame:
    """API form of events: created_at dropped, times as ISO text."""
    return events.select("id", "user_id", "movie_id", "event_type",
                         iso_text(F.col("event_timestamp")).alias("event_timestamp"),
                         iso_text(F.col("processed_at")).alias("processed_at"))


def expire_events(events: DataFrame, as_of: str | Column, days: int = 30) -> DataFrame:
    """Events on or after ``as_of - days``; older rows are removed."""
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(days))
    return events.filter(F.col("event_timestamp") >= cutoff)


def _series(order: Column, label: Column, value: Column) -> Column:
    """Rows of a small result as parallel ``labels`` and ``data`` arrays."""
    pairs = F.sort_array(F.collect_list(F.struct(order.alias("o"), label.alias("l"), value.alias("v"))))
    return F.struct(F.transform(pairs, lambda p: p["l"]).alias("labels"),
                    F.transform(pairs, lambda p: p["v"]).alias("data"))


def dashboard_snapshot(events: DataFrame, films: DataFrame, as_of: str | Column) -> DataFrame:
    """The dashboard document as one row of nested panels.

    One pre-aggregate of the log -- events per type, film and (inside the
    24-hour window) hour -- feeds the type distribution, the top-film chart,
    the hourly series and two of the totals; it is checkpointed because it
    is far smaller than the log and read four times.  Only the distinct-user
    total and the activity feed read the log again.  Each panel is a scalar
    subquery of one row.
    """
    spark: SparkSession = events.sparkSession
    work_root(spark)
    window_start = _hours_before(as_of, 24)
    hour = F.when(F.col("event_timestamp") >= window_start, F.date_trunc("hour", "event_timestamp"))
    pre = (events.select("event_type", "movie_id", hour.alias("hour"))
           .groupBy("event_type", "movie_id", "hour").agg(F.count(F.lit(1)).alias("n"))
           .checkpoint(eager=True))
    dist = pre.groupBy("event_type").agg(F.sum("n").alias("event_count"))
    dist_panel = dist.agg(_series(F.struct(-F.col("event_count"), F.col("event_type")),
                                  F.col("event_type"), F.col("event_count")).alias("p"))
    counts = pre.groupBy("movie_id").agg(F.sum("n").alias("view_count"))
    chart = chart_from_trending(trending_from_counts(counts, films))
    chart_panel = chart.agg(_series(F.col("position"), F.col("label"), F.col("value")).alias("p"))
    hourly = (pre.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.sum("n").alias("view_count"))
              .withColumn("label", hour_label(F.col("hour"))))
    hourly_panel = hourly.agg(_series(F.col("hour"), F.col("label"), F.col("view_count")).alias("p"))
    totals_panel = pre.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_events"),
        events.agg(F.countDistinct("user_id")).scalar().alias("total_users"),
        F.countDistinct("movie_id").alias("total_movies")).select(
        F.struct("total_events", "total_users", "total_movies").alias("p"))
    feed = activity_feed(events, films)
    feed_panel = feed.agg(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "user_id", "movie_title", "event_type", "timestamp"))),
        lambda r: r.dropFields("rank")).alias("p"))
    return spark.range(1).select(
        dist_panel.scalar().alias("event_types"),
        chart_panel.scalar().alias("top_movies"),
        hourly_panel.scalar().alias("hourly_views"),
        totals_panel.scalar().alias("totals"),
        feed_panel.scalar().alias("recent_activity"),
        F.date_format(as_timestamp(as_of), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
    )


def register_sql(events: DataFrame, view_prefix: str = "") -> None:
    """Make the statistics view and the two event functions callable from SQL.

    * ``user_events_stats`` -- a view of per-type statistics;
    * ``get_recent_events(limit_count = 10)`` -- latest processed events;
    * ``get_user_events(p_user_id, limit_count = 100)`` -- one user's history.
    """
    spark = events.sparkSession
    base = f"{view_prefix}user_events"
    events.createOrReplaceTempView(base)
    user_events_stats(events).createOrReplaceTempView(f"{view_prefix}user_events_stats")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {view_prefix}get_recent_events(limit_count INT DEFAULT 10)
        RETURNS TABLE (rank INT, id BIGINT, user_id BIGINT, movie_id BIGINT, event_type STRING,
                       event_timestamp TIMESTAMP, processed_at TIMESTAMP)
        RETURN SELECT CAST(rn AS INT), id, user_id, movie_id, event_type, event_timestamp, processed_at
               FROM (SELECT *, row_number() OVER (ORDER BY processed_at DESC, id DESC) AS rn FROM {base})
               WHERE rn <= limit_count
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {view_prefix}get_user_events(p_user_id BIGINT, limit_count INT DEFAULT 100)
        RETURNS TABLE (rank INT, id BIGINT, movie_id BIGINT, event_type STRING, event_timestamp TIMESTAMP)
        RETURN SELECT CAST(rn AS INT), id, movie_id, event_type, event_timestamp
               FROM (SELECT *, row_number() OVER (ORDER BY event_timestamp DESC, id DESC) AS rn
                     FROM {base} WHERE user_id = p_user_id)
               WHERE rn <= limit_count
    """)
