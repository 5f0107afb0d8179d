"""From raw documents to packed training sequences.

Poor documents go, near duplicates shrink to one, personal data is blanked
out, and what is left is packed.  Each stage's result is written to the shared
folder before the next stage reads it, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.packing import pack_documents
from reelflow.llm.personal_data import redact_personal_data
from reelflow.llm.quality import keep_good
from reelflow.llm.simhash import keep_one_each
from reelflow.session import new_run_dir


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    return keep_good(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(docs)


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by the names of their kinds, and bring ``n_chars`` up to date."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every token a place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_poor),
    ("near_duplicates", drop_duplicates),
    ("personal_data", blank_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns the packed places."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
