"""Empty and all-bad feeds, reruns, odd markup and version histories, with expected values written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedyard.functions import text as tx
from feedyard.functions.feed import classify_lines, expand_message, valid_lines
from feedyard.plans import feed, history, tables
from feedyard.plans.current import feed_versions
from feedyard.schema import FEED_LINE_SCHEMA
from feedyard.streaming import etl, landing, live, upsert

START = dt.datetime(2026, 4, 1)


def lines(spark, values, hours=0):
    rows = [(i + 1, START + dt.timedelta(hours=hours * i), "landing/x", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


@pytest.mark.parametrize("values", [[], ["", " "]], ids=["no lines", "blank lines"])
def test_jobs_survive_a_feed_without_messages(spark, scratch, values):
    root = os.path.join(scratch, f"feed-{len(values)}")
    lines(spark, values).write.parquet(f"{root}/feed_lines.parquet")
    assert tables.build_message_tables(spark, root).isEmpty()
    assert {r.n_rows for r in tables.load_message_tables(spark, root).collect()} == {0}
    assert etl.incremental_message_tables(spark, root).isEmpty()
    assert landing.land_feed_hourly(spark, root).count() == len(values)
    assert landing.build_tables_from_landing(spark, root).isEmpty()
    assert tuple(live.streaming_message_counts(spark, root).first()) == (0, 0)
    assert live.streaming_top_categories(spark, root).isEmpty()
    for job in (feed.feed_dashboard, tables.dashboard_from_tables):
        assert {(r.metric, r["count"]) for r in job(spark, root).collect()} == {("total_events", 0), ("unique_events", 0)}


def test_reruns_add_nothing_and_leave_no_working_data(spark, scratch):
    """Two rejected lines and one message, made up for the test."""
    root, out = os.path.join(scratch, "rerun"), os.path.join(scratch, "rerun-out")
    lines(spark, ["{", "", '{"id": "a"}']).write.parquet(f"{root}/feed_lines.parquet")
    for _ in range(2):
        assert feed.quarantine_feed_lines(spark, root, f"{out}/quarantine").count() == 2
        feed.feed_dashboard(spark, root, out=out)
        assert spark.read.parquet(f"{out}/quarantine").count() == 2
    assert not [name for name in os.listdir(os.path.join(scratch, "checkpoints")) if name.startswith("parsed-lines")]


def test_repeated_keys_are_valid_and_the_last_counts(spark):
    values = ['{"id":"a","x":1,"x":2}', '{"id":"a","id":"b"}', '{"id":"a"} {}', '{"id":1}', '{"id":"a","venue":{"name":3}}']
    rows = classify_lines(lines(spark, values)).orderBy("line_id").collect()
    assert [r.reason for r in rows] == [None, None, "malformed", "malformed", "malformed"]
    assert [r.message.id for r in rows[:2]] == ["a", "b"]


def test_hours_of_the_landed_store(spark, scratch):
    root, store = os.path.join(scratch, "hours"), os.path.join(scratch, "hours-store")
    lines(spark, [json.dumps({"id": str(i)}) for i in range(30)], hours=1).write.parquet(f"{root}/feed_lines.parquet")
    landing.land_feed_hourly(spark, root, store)
    bounds = dict(from_hour=START + dt.timedelta(hours=2), to_hour=START + dt.timedelta(hours=25))
    events = landing.build_tables_from_landing(spark, root, store=store, **bounds)
    assert sorted(int(r.event_id) for r in events.collect()) == list(range(2, 25))
    plan = landing.landed_hours(landing.read_landed(spark, store), **bounds)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(" in plan and "hour" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_markup_and_references(spark):
    cases = {
        '<a title="<!-- x -->">T</a>': "T",
        "&#1114112;&#x110000;&#xFFFFFFFFFFFFFFFFFFFF;&#0;": "�" * 4,
        "&check;&lbrace;&#128;&#x1F600;": "✓{€😀",
        "a & b &unknown; &amp;lt; &": "a & b &unknown; &lt; &",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert [r[0] for r in df.select(tx.strip_markup(F.col("t"))).collect()] == list(cases.values())


def test_history_status_changes_and_activity(spark):
    event = lambda mtime, status, **more: json.dumps({"id": "e", "mtime": mtime, "status": status, "group": {"id": 7}, **more})
    values = [event(10, "suggested"), event(30, "upcoming"), event(20, "cancelled"), event(10, "suggested"), event(None, None)]
    parsed = classify_lines(lines(spark, values, hours=1))
    versions = feed_versions(expand_message(valid_lines(parsed), "line_id", "arrival_ts"))
    found = history.history_of(versions).orderBy("version")
    assert [(r.version, r.mtime, r.status, r.current_to, r.is_current) for r in found.collect()] == [
        (1, None, None, 10, False),
        (2, 10, "suggested", 20, False),
        (3, 20, "cancelled", 30, False),
        (4, 30, "upcoming", None, True),
    ]
    changes = {tuple(r) for r in history.changes_of(found).collect()}
    assert changes == {(None, "suggested", 1, 1), ("suggested", "cancelled", 1, 1), ("cancelled", "upcoming", 1, 1)}
    assert [tuple(r) for r in history.activity_of(versions).collect()] == [(7, None, 1, 1, 0, 0)]


def test_compaction_changes_nothing(spark, scratch):
    out = os.path.join(scratch, "compacted")
    message = lambda i, mtime: json.dumps({"id": str(i), "mtime": mtime})
    seed = classify_lines(lines(spark, [message(i, 5) for i in range(4)]))
    upsert.write_seed(upsert.current_events_of(feed_versions(expand_message(valid_lines(seed), "line_id", "arrival_ts"))), out)
    upsert.apply_batch(lines(spark, [message(1, 9), message(2, 1)]), 0, out)
    assert spark.read.parquet(f"{out}/deltas/batch_id=0").count() == 2
    before = {(r.event_id, r.mtime) for r in upsert.read_current(spark, out).collect()}
    upsert.compact(spark, out)
    upsert.apply_batch(lines(spark, []), 1, out)
    assert {(r.event_id, r.mtime) for r in upsert.read_current(spark, out).collect()} == before
    assert before == {("0", 5), ("1", 9), ("2", 5), ("3", 5)}
