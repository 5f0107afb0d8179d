"""Edge cases of labels, search patterns, time cut-offs and ranking metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelflow.functions.text import cut_label
from reelflow.operators import analytics as A
from reelflow.operators import catalog as C

FILM_SCHEMA = ("id bigint, title string, genres string, poster_url string, overview string, release_date string, "
               "rating_avg double")
EVENT_SCHEMA = ("id bigint, user_id bigint, movie_id bigint, event_type string, event_timestamp timestamp, "
                "processed_at timestamp, created_at timestamp")


def test_labels_cut_after_thirty_characters(spark):
    thirty = "Ä" * 29 + "z"
    rows = spark.createDataFrame([(thirty,), (thirty + "!",), (None,)], "t string")
    got = [r.l for r in rows.select(cut_label(F.col("t")).alias("l")).collect()]
    assert got == [thirty, thirty + "...", None]


def test_search_terms_with_wildcards_and_backslash(spark):
    films = spark.createDataFrame([
        (1, "a_b story", "Drama", None, None, None, 0.0), (2, "axb", "War", None, None, None, 0.0),
        (3, "100% love", "Romance", None, None, None, 0.0), (4, "back\\slash", None, None, None, None, 0.0),
        (5, None, "Comedy", None, None, None, 0.0)], FILM_SCHEMA)

    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(C.search_movies(films, "")) == [1, 2, 3, 4, 5]
    assert ids(C.search_movies(films, "a_b")) == [1, 2]
    assert ids(C.search_movies(films, "%")) == [1, 2, 3, 4, 5]
    assert ids(C.search_movies(films, "\\")) == [4]
    assert ids(C.search_movies(films, "COMEDY")) == [5]
    assert C.quick_search(films, "").count() == 0
    assert ids(C.quick_search(films, "A_B")) == [1, 2]


def test_events_on_each_cut_off(spark):
    as_of = "2027-01-01 00:00:00"
    stamps = [dt.datetime(2026, 12, 31, 0, 0), dt.datetime(2026, 12, 31, 23, 0), dt.datetime(2026, 12, 2, 0, 0),
              dt.datetime(2026, 12, 1, 23, 59, 59)]
    events = spark.createDataFrame([(i + 1, 1, 7, "click", ts, ts, None) for i, ts in enumerate(stamps)],
                                   EVENT_SCHEMA)
    hours = {r.hour for r in A.hourly_views(events, as_of).collect()}
    assert dt.datetime(2026, 12, 31, 0, 0) in hours and dt.datetime(2026, 12, 31, 23, 0) in hours
    assert [r.id for r in A.events_since(events, as_of).collect()] == []
    kept = sorted(r.id for r in A.expire_events(events, as_of).collect())
    assert kept == [1, 2, 3]
