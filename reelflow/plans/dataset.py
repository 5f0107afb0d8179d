"""Bulk-load jobs over raw data drops (the ``dataset_files`` line table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.ranking import number_rows
from reelflow.session import new_run_dir
from reelflow.sources import dataset_drop as D
from reelflow.sources import versioned
from reelflow.tables import SCHEMAS, read_table, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_files")


def read_users_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.read_dat(_lines(spark, data_dir), "users.dat")


def read_movies_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.read_dat(_lines(spark, data_dir), "movies.dat")


def read_ratings_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.read_dat(_lines(spark, data_dir), "ratings.dat")


def read_posters_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.read_posters_csv(_lines(spark, data_dir))


def attach_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.attach_posters(_lines(spark, data_dir))


def dataset_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected ``.dat`` line with its reason (the quarantine)."""
    return D.dataset_rejects(_lines(spark, data_dir))


def _as_films(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Accepted movie lines as catalog rows with their posters, and the drop they came with."""
    return D.attach_posters(lines, movies.select("path", "line_no", "id", "title", "genres")).select(
        "drop", F.col("id").cast("bigint").alias("id"), "title", "genres", "poster_url",
        F.lit(None).cast("string").alias("overview"), F.lit(None).cast("string").alias("release_date"),
        F.lit(None).cast("double").alias("rating_avg"))


def _as_ratings(ratings: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Accepted ratings lines, by drop and line, with ids that go on from those of ``stored``."""
    largest = 0 if stored is None else stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = number_rows(ratings.select("drop", "line_no", "user_id", "movie_id", "rating", "timestamp"),
                           ["drop", "line_no"], "id", start=largest + 1)
    return numbered.select("drop", "line_no", "id", F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"),
                           "rating", "timestamp")


def import_dataset(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load every drop into users, movies and ratings tables and report the counts.

    Accepted users become accounts (``user{id}`` names and e-mails), movies
    get their posters, ratings get consecutive ids; rejected lines go to a
    quarantine table.  Tables already under ``table_root`` keep their rows as
    they are, and get the ratings and those users and movies of each drop that
    they don't have.  All tables of the run are published as one version, so a
    failure anywhere writes nothing visible.
    """
    root = table_root or new_run_dir(spark, "dataset_import")
    lines = _lines(spark, data_dir)
    # Every line is judged once; the tables, the report and the quarantine
    # all read these verdicts.
    judged = {name: df.persist() for name, df in D.judge_all(lines).items()}
    judged, report = D.load_report(lines, judged)
    users, movies, ratings = (judged[f"{name}.dat"].where(F.col("reason").isNull()) for name in ("users", "movies", "ratings"))
    earlier = {name: versioned.current_folders(spark, root, name) for name in ("accounts", "films", "star_ratings")}
    stored = {name: spark.read.parquet(*folders) for name, folders in earlier.items() if folders}
    added = {"accounts": D.derive_accounts(users, keep=("drop",)), "films": _as_films(lines, movies)}
    for name in added.keys() & stored.keys():
        added[name] = added[name].join(stored[name].select("drop", "id"), ["drop", "id"], "left_anti")
    versioned.publish(root, {
        **added,
        "star_ratings": _as_ratings(ratings, stored.get("star_ratings")).drop("line_no"),
        "rejects": D.dataset_rejects(lines, judged),
        "load_report": report,
    }, onto=earlier)
    for df in judged.values():
        df.unpersist()
    return versioned.read_current(spark, root, "load_report")


def _already_there(new: DataFrame, stored: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``stored`` has a row with the same ``key``."""
    found = stored.select(key).join(new.select(key), key, "left_semi").distinct().withColumn(flag, F.lit(True))
    return new.join(found, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def add_data_drops(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Add new drops to the accounts, films and ratings that are there, and tell what became of every accepted line.

    Drops are added by name.  A user or film whose id, or for users whose name
    ``user{id}``, is there already or came with an earlier drop is ``kept`` as
    it is; all other lines are ``added``, ratings always.  Returns ``drop,
    table_name, line_no, id, outcome``.

    The tables are those under ``table_root``, or at first those in
    ``data_dir``.  Their files stay where they are: the new version lists them
    beside its own, and appears with all three tables at once.  Rejected lines
    go to a quarantine table.
    """
    root = table_root or new_run_dir(spark, "data_drops")
    names = ("accounts", "films", "star_ratings")
    earlier = {name: versioned.current_folders(spark, root, name) or [table_path(data_dir, name)] for name in names}
    stored = {name: spark.read.schema(SCHEMAS[name]).parquet(*earlier[name]) for name in names}
    lines = _lines(spark, data_dir)
    judged = {name: df.persist() for name, df in D.judge_all(lines).items()}
    users, movies, ratings = (judged[f"{name}.dat"].where(F.col("reason").isNull()) for name in ("users", "movies", "ratings"))
    came_before = F.min("drop").over(Window.partitionBy("id")) < F.col("drop")
    users = users.withColumns({"_before": came_before, "username": F.format_string("user%d", "id")})
    users = _already_there(_already_there(users, stored["accounts"], "id", "_id"), stored["accounts"], "username", "_name")
    movies = _already_there(movies.withColumn("_before", came_before), stored["films"], "id", "_id")
    users = users.withColumn("outcome", F.when(F.col("_before") | F.col("_id") | F.col("_name"), "kept").otherwise("added"))
    movies = movies.withColumn("outcome", F.when(F.col("_before") | F.col("_id"), "kept").otherwise("added"))
    numbered = _as_ratings(ratings, stored["star_ratings"]).persist()

    def outcomes(rows: DataFrame, name: str, outcome: Column) -> DataFrame:
        return rows.select("drop", F.lit(name).alias("table_name"), "line_no", F.col("id").cast("bigint").alias("id"),
                           outcome.alias("outcome"))

    is_new = F.col("outcome") == "added"
    versioned.publish(root, {
        "accounts": D.derive_accounts(users.where(is_new)).to(SCHEMAS["accounts"]),
        "films": _as_films(lines, movies.where(is_new)).drop("drop").to(SCHEMAS["films"]),
        "star_ratings": numbered.drop("drop", "line_no").to(SCHEMAS["star_ratings"]),
        "rejects": D.dataset_rejects(lines, judged),
        "outcomes": outcomes(users, "users", F.col("outcome")).unionByName(outcomes(movies, "movies", F.col("outcome")))
                    .unionByName(outcomes(numbered, "ratings", F.lit("added"))),
    }, onto=earlier)
    for df in (*judged.values(), numbered):
        df.unpersist()
    return versioned.read_current(spark, root, "outcomes")


def poster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with a poster of their own and with the stock one, per drop."""
    return D.poster_coverage(_lines(spark, data_dir))
