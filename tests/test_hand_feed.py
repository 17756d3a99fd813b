"""The eight made-up feed lines of tests/test_feed.py through the jobs' operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedyard.functions.feed import classify_lines, expand_message, valid_lines, well_formed_lines
from feedyard.operators.labels import CATEGORY_LABELS, STATUS_LABELS, labelled
from feedyard.operators.ranking import top_k
from feedyard.plans.current import (
    current_categories_of,
    current_events_of,
    current_groups_of,
    current_venues_of,
    feed_versions,
)
from feedyard.plans.dashboard import dashboard
from tests.test_feed import HAND_LINES


def hand_feed(spark):
    start = dt.datetime(2026, 4, 1)
    rows = [(i + 1, start + dt.timedelta(minutes=i), line) for i, line in enumerate(HAND_LINES)]
    return classify_lines(spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, value string"))


def test_totals_and_rankings(spark):
    messages = expand_message(valid_lines(hand_feed(spark)), "line_id", "arrival_ts")
    snap = {(r.metric, r.rank): (r.value, r["count"]) for r in dashboard(messages, dt.date(2026, 4, 1)).collect()}
    assert snap[("total_events", None)] == (None, 4) and snap[("unique_events", None)] == (None, 3)
    assert snap[("top_categories", 1)] == ("tech", 2)
    assert {snap[("top_categories", 2)], snap[("top_categories", 3)]} == {("outdoors/adventure", 1), (None, 1)}
    venues = [tuple(r) for r in top_k(messages, "venue.name", "venue_name").collect()]
    assert venues == [("Library", 3), (None, 1)]


def test_current_entities(spark):
    versions = feed_versions(expand_message(valid_lines(hand_feed(spark)), "line_id", "arrival_ts"))
    events = {r.event_id: r.status for r in current_events_of(versions).collect()}
    assert events == {"a": "cancelled", "b": "suggested", "c": "upcoming"}
    assert current_groups_of(versions).count() == 3
    assert {r.category_id for r in current_categories_of(versions).collect()} == {34, 23}
    venues = {(r.venue_name, r.venue_city) for r in current_venues_of(versions).collect()}
    assert venues == {("Library", "Oslo"), ("Library", "Lima")}


def test_labelled_sets(spark):
    parsed = well_formed_lines(hand_feed(spark))
    status = labelled(parsed, F.col("message.status"), STATUS_LABELS, "status")
    assert {r.line_id: r.status for r in status.collect()} == {1: 0, 3: 1, 4: 0, 5: 0}
    category = labelled(parsed, F.col("message.group.category.name"), CATEGORY_LABELS, "label")
    assert {r.line_id: r.label for r in category.collect()} == {1: 1, 2: 1, 3: 0}
