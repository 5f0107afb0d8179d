"""Catalog and account jobs: API views, searches, display fields, form
cleaning and key lookups over the ``films`` and ``accounts`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import catalog as C
from reelflow.tables import read_table


def movie_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film as the API renders it."""
    return C.movie_view(read_table(spark, data_dir, "films"))


def user_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account as the API renders it."""
    return C.user_view(read_table(spark, data_dir, "accounts"))


def lookup_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of every film some web request asked for."""
    return C.lookup_films(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "account_actions"))


def lookup_users_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts that sign-in requests ask for."""
    return C.lookup_users_by_email(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "sign_ins"))


def search_movies(spark: SparkSession, data_dir: str, term: str = "noir") -> DataFrame:
    return C.search_movies(read_table(spark, data_dir, "films"), term)


def search_users(spark: SparkSession, data_dir: str, term: str = "LIND") -> DataFrame:
    return C.search_users(read_table(spark, data_dir, "accounts"), term)


def filter_by_genre(spark: SparkSession, data_dir: str, genre: str = "sci-fi") -> DataFrame:
    return C.filter_by_genre(read_table(spark, data_dir, "films"), genre)


def quick_search(spark: SparkSession, data_dir: str, q: str = "CAFÉ") -> DataFrame:
    return C.quick_search(read_table(spark, data_dir, "films"), q)


def paginate_movies(spark: SparkSession, data_dir: str, term: str = "a", page: int = 3,
                    per_page: int = 20) -> DataFrame:
    return C.paginate_movies(read_table(spark, data_dir, "films"), term, page, per_page)


def page_totals(spark: SparkSession, data_dir: str, term: str = "a", per_page: int = 20) -> DataFrame:
    return C.page_totals(read_table(spark, data_dir, "films"), term, per_page)


def sample_movies(spark: SparkSession, data_dir: str, n: int = 30, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of films for the storefront row."""
    return C.sample_movies(read_table(spark, data_dir, "films"), n, seed)


def movie_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.movie_display(read_table(spark, data_dir, "films"))


def user_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_display(read_table(spark, data_dir, "accounts"))


def next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.next_ids({"accounts": read_table(spark, data_dir, "accounts"),
                       "films": read_table(spark, data_dir, "films")})


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_movies(read_table(spark, data_dir, "film_changes"))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_users(read_table(spark, data_dir, "account_changes")).drop("set_fields")


def user_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_conflicts(read_table(spark, data_dir, "account_changes"), read_table(spark, data_dir, "accounts"))


def lookup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts split into vector, no_vector and unlinked (cold-start) ones."""
    return C.account_links(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "user_factors"))
