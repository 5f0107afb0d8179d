"""Exactly-once micro-batch output for ``foreachBatch`` streams.

Each output table is a folder partitioned by ``query_id`` and ``batch_id``.
The query's id lives in its checkpoint, so a stream that starts from a new
checkpoint adds to the tables, although its batches count from 0 again.  A
micro-batch writes its partitions with overwrite, then records a commit marker
with its row counts.  When the stream restarts and replays a batch whose marker
exists, the batch is skipped, so a replay leaves every table unchanged;
a batch that failed before its marker is simply rewritten.  Empty
micro-batches write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reelflow.session import path_exists

COMMITS = "_batches"


class BatchSink:
    """Tables under ``root`` written once per micro-batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _part(self, spark: SparkSession, name: str, batch_id: int) -> str:
        return f"{self.table_path(name)}/query_id={_running_query(spark)}/batch_id={batch_id}"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the running query has written this batch before."""
        return path_exists(spark, self._part(spark, COMMITS, batch_id))

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._part(df.sparkSession, name, batch_id))

    def commit(self, spark: SparkSession, batch_id: int, counts: dict[str, int]) -> None:
        row = spark.range(1).select(*[F.lit(int(v)).alias(k) for k, v in counts.items()],
                                    F.current_timestamp().alias("committed_at"))
        row.coalesce(1).write.mode("overwrite").json(self._part(spark, COMMITS, batch_id))

    def previous(self, spark: SparkSession, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """The table as the running query's last batch left it; for tables that every batch writes."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._part(spark, name, batch_id - 1))

    def _commits(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("committed_at timestamp, query_id string, batch_id long").json(self.table_path(COMMITS))

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """All committed batches of a table (``batch_id`` included)."""
        full = T.StructType([*schema.fields, T.StructField("query_id", T.StringType()), T.StructField("batch_id", T.LongType())])
        try:
            data = spark.read.schema(full).parquet(self.table_path(name))
            commits = self._commits(spark)
        except AnalysisException:
            return spark.createDataFrame([], full).drop("query_id")
        return data.join(commits, ["query_id", "batch_id"], "left_semi").select(*schema.fieldNames(), "batch_id")

    def latest(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """The table as the newest committed batch of any query left it."""
        try:
            newest = self._commits(spark).orderBy(F.desc("committed_at"), F.desc("batch_id")).first()
        except AnalysisException:
            newest = None
        if newest is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(
            f"{self.table_path(name)}/query_id={newest.query_id}/batch_id={newest.batch_id}")


def _running_query(spark: SparkSession) -> str:
    """Id of the streaming query whose micro-batch is being handled."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        # Release the checkpoint before anyone restarts from it.
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
