"""Table maintenance jobs: apply pending edit batches and publish new versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import maintenance as M
from reelflow.operators.catalog import refresh_film_ratings as refreshed
from reelflow.session import new_run_dir
from reelflow.sources import versioned
from reelflow.tables import read_table


def apply_film_changes(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply the pending catalog edits; publish the new films table and the rejected edits."""
    root = table_root or new_run_dir(spark, "films")
    films, rejects = M.apply_film_changes(read_table(spark, data_dir, "films"),
                                          read_table(spark, data_dir, "film_changes"))
    versioned.publish(root, {"films": films, "rejects": rejects})
    return versioned.read_current(spark, root, "films")


def apply_account_changes(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply the pending account edits; publish the new accounts table and the rejected edits."""
    root = table_root or new_run_dir(spark, "accounts")
    accounts, rejects = M.apply_account_changes(read_table(spark, data_dir, "accounts"),
                                                read_table(spark, data_dir, "account_changes"))
    versioned.publish(root, {"accounts": accounts, "rejects": rejects})
    return versioned.read_current(spark, root, "accounts")


def refresh_film_ratings(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Bring every film's average rating up to date; publish the new films table."""
    root = table_root or new_run_dir(spark, "film_ratings")
    versioned.publish(root, {"films": refreshed(read_table(spark, data_dir, "films"),
                                                read_table(spark, data_dir, "star_ratings"))})
    return versioned.read_current(spark, root, "films")
