"""The event topic: read it as a batch or a stream, publish events to it.

In production the topic lives in Kafka (``format='kafka'``, which needs the
Spark Kafka connector on the classpath).  A topic can also be a folder of
Parquet files with the columns of a Kafka record (``topic, partition,
msg_offset, broker_ts, value``); that form serves replays, tests and
environments without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.eventjson import event_json
from reelflow.tables import EVENT_MESSAGES

EVENT_TOPIC = "user-events"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("broker_ts"), "value")


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", topic: str = EVENT_TOPIC,
               options: dict[str, str] | None = None) -> DataFrame:
    """All messages of a topic as a batch DataFrame."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    return spark.read.schema(EVENT_MESSAGES).parquet(source)


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", topic: str = EVENT_TOPIC,
                      options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream, from the earliest message.

    ``source`` is a folder (or glob) of topic files for ``fmt='parquet'``;
    for Kafka, pass ``kafka.bootstrap.servers`` in ``options``.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(EVENT_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def publish_events(events: DataFrame, target: str, fmt: str = "parquet", topic: str = EVENT_TOPIC,
                   options: dict[str, str] | None = None) -> None:
    """Publish events (``user_id, movie_id, event_type, timestamp``) as UTF-8 JSON.

    Kafka assigns offsets itself; the folder form records the record value
    and topic, appending one set of files per call.
    """
    value = event_json(F.col("user_id"), F.col("movie_id"), F.col("event_type"), F.col("timestamp"))
    records = events.select(F.lit(topic).alias("topic"), value.alias("value"))
    if fmt == "kafka":
        writer = records.write.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    records.write.mode("append").parquet(target)
