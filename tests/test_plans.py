"""Physical plans: no row-at-a-time Python, no cross products, pruned scans,
and top-k reports that never sort the whole event log."""

from __future__ import annotations

import pytest

from reelflow.operators import analytics
from reelflow.operators import catalog as catalog_operators
from reelflow.plans import activity
from reelflow.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_reports_limit_before_sorting_everything(spark, sf_small):
    events, films = read_table(spark, sf_small, "event_log"), read_table(spark, sf_small, "films")
    analytics.register_sql(events)
    for report in (analytics.recent_events(events, 5000), analytics.user_history(events, 3, 5000),
                   catalog_operators.paginate_movies(films, "", page=300),
                   spark.sql("SELECT * FROM get_recent_events(5000)"), spark.sql("SELECT * FROM get_user_events(3, 5000)")):
        plan = _plan(report)
        assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan, plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(activity.trending_movies(spark, sf_small))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    plan = _plan(activity.hourly_views(spark, sf_small))
    assert "ReadSchema: struct<event_timestamp:timestamp>" in plan and "GreaterThanOrEqual(event_timestamp" in plan
