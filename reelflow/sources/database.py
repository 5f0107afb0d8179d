"""Relational database tables over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric key, so
a large table is read by many tasks in parallel and filters and column
selections reach the database.  Appends write each partition in batches;
they are at-least-once (a retried task may insert its rows again), unlike
the Parquet sinks, which are idempotent per batch.  The JDBC driver of the
database must be on Spark's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, key: str | None = None,
              num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table; with ``key``, as ``num_partitions`` parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if key is None:
        return reader.load()
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {table}'))
    for k, v in (properties or {}).items():
        bounds = bounds.option(k, v)
    lo, hi = bounds.load().first()
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", f'"{key}"').option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions)).load())


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Append rows; a missing table is created (``column_types`` overrides DDL types)."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

