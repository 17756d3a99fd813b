"""Dashboard totals and rankings over the message archive."""

from __future__ import annotations

import datetime as dt

import pytest

from feedyard.plans import dashboard as d
from tests.helpers import assert_same_rows

RANKING_QUERIES = [
    (d.top_event_names, d.TOP_EVENT_NAMES_SQL),
    (d.top_categories, d.TOP_CATEGORIES_SQL),
    (d.top_group_names, d.TOP_GROUP_NAMES_SQL),
    (d.top_group_cities, d.TOP_GROUP_CITIES_SQL),
    (d.top_group_countries, d.TOP_GROUP_COUNTRIES_SQL),
    (d.top_venue_names, d.TOP_VENUE_NAMES_SQL),
    (d.top_venue_cities, d.TOP_VENUE_CITIES_SQL),
    (d.top_venue_countries, d.TOP_VENUE_COUNTRIES_SQL),
    (d.total_messages, d.TOTAL_MESSAGES_SQL),
    (d.unique_events, d.UNIQUE_EVENTS_SQL),
    (d.report_period, d.REPORT_PERIOD_SQL),
    (d.preview_messages, d.PREVIEW_MESSAGES_SQL),
    (d.approx_unique_events, d.APPROX_UNIQUE_EVENTS_SQL),
    (d.approx_unique_events_by_category, d.APPROX_UNIQUE_EVENTS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", RANKING_QUERIES, ids=[j.__name__ for j, _ in RANKING_QUERIES])
def test_matches_sql(spark, medium, job, sql):
    assert_same_rows(job(spark, medium), medium, sql)


def test_snapshot_matches_sql_and_reruns_in_place(spark, medium, scratch):
    target = f"{scratch}/snapshots"
    first = d.dashboard_snapshot(spark, medium, d.DEFAULT_AS_OF, target)
    assert_same_rows(first, medium, d.DASHBOARD_SNAPSHOT_SQL)
    n_first = first.count()
    again = d.dashboard_snapshot(spark, medium, d.DEFAULT_AS_OF, target)
    assert again.count() == n_first <= 82
    d.dashboard_snapshot(spark, medium, dt.date(2026, 4, 2), target)
    assert spark.read.parquet(target).select("as_of").distinct().count() == 2


def test_snapshot_equals_separate_rankings(spark, small):
    snap = d.dashboard(d.archive(spark, small), d.DEFAULT_AS_OF)
    for metric in d.RANKINGS:
        alone = [tuple(r) for r in getattr(d, metric)(spark, small).collect()]
        rows = snap.where(f"metric = '{metric}'").orderBy("rank").select("value", "count").collect()
        assert [tuple(r) for r in rows] == alone


def test_ranking_laws(spark, medium):
    rows = d.top_venue_cities(spark, medium).collect()
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True) and len(rows) <= 10
