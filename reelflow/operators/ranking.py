"""Ranking: top-k, top-k per group and consecutive numbering at scale.

* ``top_k`` keeps the first ``k`` rows of a total order.  Spark plans it as
  a per-partition limit followed by a final limit over at most
  ``k x partitions`` rows, so no full sort or single-partition shuffle of
  the input happens.
* ``top_k_per_group`` does the same within each group (``WindowGroupLimit``
  trims every map partition before the shuffle, so a hot group sends at most
  ``k`` rows per partition).
* ``number_rows`` gives every row of an unbounded frame a consecutive number
  in a total order: a range shuffle, a per-partition position and a running
  sum of partition sizes (one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import work_root

OrderSpec = Sequence[Column | str]


def _cols(spec: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k."""
    first = df.orderBy(*_cols(order)).limit(k)
    return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order`` with ``rank`` 1..k."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: OrderSpec, col_name: str = "row_number",
                start: int | Column = 1, num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in a total order, without gaps.

    The order should be total (unique); rows that tie get consecutive
    numbers in an unspecified order.  ``start`` may be a literal or a
    column of a one-row frame cross-referenced by the caller.
    """
    spark = df.sparkSession
    work_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    placed = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # Both reads below must see the same placement of rows; a reliable
    # checkpoint pins it and survives the loss of executors.
    placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: a size bound that holds at any data volume.
    return (placed.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(col_name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_offset"))
