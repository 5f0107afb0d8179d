"""Runnable jobs over a folder of tables: ``job(spark, data_dir)`` applies an operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.html_text import extract_pages
from reelflow.llm.maxscore import top_k_vectors
from reelflow.llm.packing import pack_documents
from reelflow.llm.personal_data import find_personal_data
from reelflow.llm.piece_codec import decode_pieces, encode_pieces
from reelflow.llm.quality import score_quality
from reelflow.llm.simhash import near_duplicates
from reelflow.llm.token_rows import token_rows
from reelflow.llm.toxicity import score_toxicity
from reelflow.llm.url_filter import filter_urls
from reelflow.llm.vector_codes import encode_vectors
from reelflow.llm.vector_dedup import near_duplicate_vectors

#: Every vector whose id this divides is a query of ``nearest_vectors``.
QUERY_STEP = 100


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 512 to 8,192 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in all documents."""
    return find_personal_data(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents."""
    return score_quality(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k_vectors(vectors.filter(vectors.vec_id % QUERY_STEP == 0), vectors)


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all vectors."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return token_rows(_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, and the text that they spell."""
    return decode_pieces(encode_pieces(_table(spark, data_dir, "documents")))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URLs of all pages."""
    return filter_urls(_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of all documents."""
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of eight bytes for all vectors."""
    return encode_vectors(_table(spark, data_dir, "embeddings"))
