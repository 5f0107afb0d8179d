"""Exports of tables: CSV with a header, and Parquet snapshots.

The CSV form follows RFC 4180 quoting (a quote inside a field is doubled;
fields holding a comma, quote or line break are quoted).  NULL is an empty
field, while an empty string is written as ``""`` so the two read back
apart.  Timestamps are UTC text ``YYYY-MM-DD HH:MM:SS`` with a fraction
(trailing zeros removed) only when it is non-zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.timefmt import csv_text

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as its CSV text form."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            cols.append(csv_text(c).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Write the rows as CSV files with a header row to a new folder."""
    writer = as_csv_text(df).write.mode("error")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


# Stands in for a quoted empty field while reading, so that it is not taken
# for NULL (an unquoted empty field).
_EMPTY_MARK = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported CSV back, every field as text.

    An empty field is NULL; a quoted empty field (``""``) is the empty string.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", "true").option("nullValue", "").option("emptyValue", _EMPTY_MARK)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def write_snapshot(df: DataFrame, path: str) -> None:
    """Copy a table to a snapshot folder (Parquet keeps types and microseconds)."""
    df.write.mode("error").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
