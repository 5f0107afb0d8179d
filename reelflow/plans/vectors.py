"""Model and recommendation jobs: training, evaluation, vector search,
recommendations and publishing of the vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import collaborative as C
from reelflow.operators import events as E
from reelflow.operators import model as M
from reelflow.operators import recommend as R
from reelflow.session import new_run_dir, shuffles_dropped, work_root
from reelflow.sources import versioned
from reelflow.tables import read_table


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.training_ratings(read_table(spark, data_dir, "star_ratings"))


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense indexes of the user and movie ids of the training ratings."""
    return M.index_ids(_training(spark, data_dir))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.matrix_shape(_training(spark, data_dir))


def train_factors(spark: SparkSession, data_dir: str, seed: int = M.SEED) -> DataFrame:
    """32-element user and movie vectors fitted to the ratings."""
    return M.train_factors(_training(spark, data_dir), seed=seed)


def tune_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's error on held-out ratings for each vector length."""
    return M.tune_factors(_training(spark, data_dir))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predict_ratings(read_table(spark, data_dir, "star_ratings"), read_table(spark, data_dir, "user_factors"),
                             read_table(spark, data_dir, "movie_factors"))


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.training_loss(predict_ratings(spark, data_dir))


def nearest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.nearest_movies(read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "movie_factors"))


def nearest_movies_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.nearest_movies_dot(read_table(spark, data_dir, "user_factors"),
                                read_table(spark, data_dir, "movie_factors"))


def assign_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """IVF cells of the user and the movie vectors."""
    return R.vector_cells(read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "movie_factors"))


def nearest_movies_ivf(spark: SparkSession, data_dir: str, index_root: str | None = None) -> DataFrame:
    """Approximate nearest movies of every user through the stored index of the movie vectors.

    The index under ``index_root`` is searched as it is, be it from an earlier
    call or from ``retrain_and_publish``; only where there is none is one
    built from the movie vectors and published.
    """
    root = index_root or new_run_dir(spark, "movie_index")
    if not versioned.current_folders(spark, root, "movie_cells"):
        indexed, centroids = R.movie_index(read_table(spark, data_dir, "movie_factors"))
        versioned.publish(root, {"movie_cells": indexed, "movie_centroids": centroids}, split_by={"movie_cells": "cell"})
    cells = versioned.read_current(spark, root, "movie_cells", "movie_id bigint, embedding array<float>, cell int")
    return R.search_movie_index(read_table(spark, data_dir, "user_factors"), cells,
                                versioned.read_current(spark, root, "movie_centroids"))


def hydrate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hydrate_hits(nearest_movies(spark, data_dir), read_table(spark, data_dir, "films"))


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recommend(nearest_movies(spark, data_dir), read_table(spark, data_dir, "films"))


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen catalog films for every user from what people with the same taste liked."""
    return C.recommend_collaborative(read_table(spark, data_dir, "star_ratings"), read_table(spark, data_dir, "films"))


def compare_recommenders(spark: SparkSession, data_dir: str, start: str = "2026-12-01 00:00:00") -> DataFrame:
    """Click-through of vector search and of collaborative filtering on the ratings before ``start``."""
    ratings = C.rated_before(read_table(spark, data_dir, "star_ratings"), start)
    work_root(spark)
    # One list after the other is kept by its ids alone, so that the files of both searches are never there at once.
    with shuffles_dropped(spark):
        by_vector = recommend(spark, data_dir).select("user_id", "movie_id").checkpoint()
        by_taste = C.recommend_collaborative(ratings, read_table(spark, data_dir, "films")).select("user_id", "movie_id").checkpoint()
    return C.click_through({"vector": by_vector, "collaborative": by_taste}, read_table(spark, data_dir, "event_log"), start)


def recommend_with_fallback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the recommendations table of every account and return it."""
    out = out_dir or new_run_dir(spark, "recommendations")
    recs = R.recommend_with_fallback(read_table(spark, data_dir, "accounts"),
                                     read_table(spark, data_dir, "user_factors"),
                                     read_table(spark, data_dir, "movie_factors"),
                                     read_table(spark, data_dir, "films"))
    recs.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def complete_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's recommendation list completed with the catalog's API rows."""
    recs = R.recommend_with_fallback(read_table(spark, data_dir, "accounts"),
                                     read_table(spark, data_dir, "user_factors"),
                                     read_table(spark, data_dir, "movie_factors"),
                                     read_table(spark, data_dir, "films"))
    return R.complete_recommendations(recs, read_table(spark, data_dir, "films"))


def _as_kind_rows(user_vecs: DataFrame, movie_vecs: DataFrame) -> DataFrame:
    return (user_vecs.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "embedding")
            .unionByName(movie_vecs.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "embedding")))


def _read_published(spark: SparkSession, root: str) -> DataFrame:
    return _as_kind_rows(versioned.read_current(spark, root, "user_factors"),
                         versioned.read_current(spark, root, "movie_factors"))


def publish_embeddings(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Publish the given vectors as a new version of both vector tables."""
    root = table_root or new_run_dir(spark, "vectors")
    versioned.publish(root, {"user_factors": read_table(spark, data_dir, "user_factors"),
                             "movie_factors": read_table(spark, data_dir, "movie_factors")})
    return _read_published(spark, root)


def retrain_and_publish(spark: SparkSession, data_dir: str, table_root: str | None = None,
                        seed: int = M.SEED) -> DataFrame:
    """Retrain the vectors from all ratings, index the movie vectors, publish all at once.

    Nothing is published unless training and indexing both succeed.
    """
    root = table_root or new_run_dir(spark, "vectors")
    vectors = M.train_factors(_training(spark, data_dir), seed=seed)
    users = vectors.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), "embedding")
    movies = vectors.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), "embedding")
    with shuffles_dropped(spark):
        indexed, centroids = R.movie_index(movies)
        versioned.publish(root, {"user_factors": users, "movie_factors": movies, "movie_cells": indexed,
                                 "movie_centroids": centroids}, split_by={"movie_cells": "cell"})
    return _read_published(spark, root)
