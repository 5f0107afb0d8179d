"""Schemas of the service tables and a reader for a folder of Parquet files.

Every table is read with an explicit schema so that a job never depends on
inference, and a table written by one job reads back with the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("dataset_user_id", T.LongType()),
])

FILMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("poster_url", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("rating_avg", T.DoubleType()),
])

STAR_RATINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

EVENT_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

EVENT_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

ACCOUNT_ACTIONS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

USER_FACTORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

MOVIE_FACTORS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

FILM_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("set_fields", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("poster_url", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("rating_avg", T.StringType()),
])

ACCOUNT_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("set_fields", T.ArrayType(T.StringType())),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("dataset_user_id", T.StringType()),
])

DATASET_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

SIGN_INS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "films": FILMS,
    "star_ratings": STAR_RATINGS,
    "event_messages": EVENT_MESSAGES,
    "event_log": EVENT_LOG,
    "account_actions": ACCOUNT_ACTIONS,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
    "film_changes": FILM_CHANGES,
    "account_changes": ACCOUNT_CHANGES,
    "dataset_files": DATASET_FILES,
    "sign_ins": SIGN_INS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema.

    The service keeps and reports every time in UTC, so the session's time
    zone is set to UTC for the jobs that read its tables.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
