"""Event-log reports: the dashboard panels and the inspection queries.

Each job reads the service tables from ``data_dir`` and returns the report
as a DataFrame.  Reports that look back from a point in time take ``as_of``;
the scheduled reports use ``REPORT_AS_OF``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import analytics as A
from reelflow.tables import read_table

# The reporting cut-off of the scheduled reports (UTC).
REPORT_AS_OF = "2027-01-01 00:00:00"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type over the whole log (the pie chart)."""
    return A.event_type_distribution(_events(spark, data_dir))


def user_events_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``user_events_stats`` SQL view: per-type counts, distinct users and movies, time range."""
    A.register_sql(_events(spark, data_dir))
    return spark.table("user_events_stats")


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of events, distinct users and distinct movies."""
    return A.event_totals(_events(spark, data_dir))


def trending_movies(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The most-viewed catalog films over all time."""
    return A.trending_movies(_events(spark, data_dir), _films(spark, data_dir), limit)


def top_movies_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart series of the ten most viewed films."""
    return A.top_movies_chart(_events(spark, data_dir), _films(spark, data_dir))


def hourly_views(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Events per hour over the 24 hours before ``as_of``."""
    return A.hourly_views(_events(spark, data_dir), as_of)


def processing_rate(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Events processed per minute in the hour before ``as_of``."""
    return A.processing_rate(_events(spark, data_dir), as_of)


def ingest_latency(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Mean event-to-processing delay in the hour before ``as_of``."""
    return A.ingest_latency(_events(spark, data_dir), as_of)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_users(_events(spark, data_dir))


def top_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_movie_ids(_events(spark, data_dir))


def events_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.events_with_movies(_events(spark, data_dir), _films(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``get_recent_events()`` called from SQL with its default limit."""
    A.register_sql(_events(spark, data_dir))
    return spark.sql("SELECT * FROM get_recent_events()")


def user_history(spark: SparkSession, data_dir: str, user_id: int = 3) -> DataFrame:
    """``get_user_events(user_id)`` called from SQL with its default limit."""
    A.register_sql(_events(spark, data_dir))
    return spark.sql("SELECT * FROM get_user_events(:uid)", args={"uid": user_id})


def history_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.history_per_user(_events(spark, data_dir))


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.activity_feed(_events(spark, data_dir), _films(spark, data_dir))


def events_since(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return A.events_since(_events(spark, data_dir), as_of)


def events_of_user(spark: SparkSession, data_dir: str, user_id: int = 3) -> DataFrame:
    return A.events_of_user(_events(spark, data_dir), user_id)


def event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.event_view(_events(spark, data_dir))


def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The whole dashboard document as one nested row."""
    return A.dashboard_snapshot(_events(spark, data_dir), _films(spark, data_dir), as_of)
