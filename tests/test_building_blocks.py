"""Numbering, publishing, sampling, exports, drops and the dashboard document."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelflow.operators import analytics as A
from reelflow.operators import catalog as C
from reelflow.operators.ranking import number_rows
from reelflow.plans import activity
from reelflow.sources import exports
from reelflow.tables import read_table


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id"))
    got = number_rows(df.repartition(13), ["k", "id"], "n", start=41).collect()
    ordered = sorted(got, key=lambda r: (r.k, r.id))
    assert [r.n for r in ordered] == list(range(41, 41 + 5000))


def test_number_rows_of_nothing(spark):
    assert number_rows(spark.range(0).withColumnRenamed("id", "k"), ["k"], "n").count() == 0


def test_sample_is_distinct_reproducible_and_seeded(spark, sf_medium):
    films = read_table(spark, sf_medium, "films")
    a = [tuple(r) for r in C.sample_movies(films, 30, 42).orderBy("rank").collect()]
    b = [tuple(r) for r in C.sample_movies(films, 30, 42).orderBy("rank").collect()]
    c = [tuple(r) for r in C.sample_movies(films, 30, 7).orderBy("rank").collect()]
    assert a == b and a != c
    assert len({r[1] for r in a}) == 30 and [r[0] for r in a] == list(range(1, 31))
    small = C.sample_movies(films.limit(4), 30, 42).collect()
    assert len(small) == 4


def test_csv_export_round_trips_awkward_text(spark, tmp_dir):
    # Made-up event types holding a comma, a quote, a line break, spaces and an empty value.
    rows = [(1, 2, 3, 'a,b', None), (2, 2, 3, 'say "hi"', None), (3, 2, 3, "two\nlines", None),
            (4, 2, 3, "  padded ", None), (5, 2, 3, "", None), (6, 2, 3, None, None)]
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, movie_id bigint, event_type string, "
                                     "created_at timestamp")
    path = os.path.join(tmp_dir, "csv")
    exports.export_csv(df, path)
    back = {r.id: r.event_type for r in exports.read_csv_text(spark, path, df.columns).collect()}
    assert back == {"1": "a,b", "2": 'say "hi"', "3": "two\nlines", "4": "  padded ", "5": "", "6": None}


def test_dashboard_document_matches_its_panels(spark, sf_medium):
    doc = activity.dashboard_snapshot(spark, sf_medium).first()
    events = read_table(spark, sf_medium, "event_log")
    films = read_table(spark, sf_medium, "films")
    dist = {r.event_type: r.event_count for r in A.event_type_distribution(events).collect()}
    assert dict(zip(doc.event_types.labels, doc.event_types.data)) == dist
    chart = sorted(A.top_movies_chart(events, films).collect(), key=lambda r: r.position)
    assert doc.top_movies.labels == [r.label for r in chart] and doc.top_movies.data == [r.value for r in chart]
    hourly = sorted(A.hourly_views(events, activity.REPORT_AS_OF).collect(), key=lambda r: r.hour)
    assert doc.hourly_views.data == [r.view_count for r in hourly]
    totals = A.event_totals(events).first()
    assert tuple(doc.totals) == tuple(totals)
    feed = sorted(A.activity_feed(events, films).collect(), key=lambda r: r["rank"])
    assert [r.movie_title for r in doc.recent_activity] == [r.movie_title for r in feed]
    assert doc.timestamp == "2027-01-01T00:00:00"


def test_dashboard_on_an_empty_log(spark, sf_small):
    events = read_table(spark, sf_small, "event_log").limit(0)
    films = read_table(spark, sf_small, "films")
    chart = A.top_movies_chart(events, films).collect()
    assert [(r.position, r.value) for r in chart] == [(1, 0)]
    assert tuple(A.event_totals(events).first()) == (0, 0, 0)
    assert A.ingest_latency(events, "2027-01-01 00:00:00").first().avg_latency_seconds is None
