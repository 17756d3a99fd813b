"""Raw JSON files, period figures, rescheduled events, group categories and the upsert of current events."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedyard.plans import current, groups, history, periods, tables
from feedyard.sources.raw import write_raw_files
from feedyard.sources.tables import scan_lines
from tests.helpers import assert_same_rows, spark_rows

SQL = [
    (tables.tables_from_raw_json, tables.TABLES_FROM_RAW_JSON_SQL),
    (periods.period_report, periods.PERIOD_REPORT_SQL),
    (history.rescheduled_events, history.RESCHEDULED_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), root, sql)


def test_raw_files_are_read_by_pattern_and_split_at_line_feeds_only(spark, small, scratch):
    store = f"{scratch}/raw store+1"
    rows = [(2, "landing/2026/04/01/00/b é+%.json", '{"id": "2",\r "name": "x"}'), (1, "landing/2026/04/01/00/b é+%.json", '{"id": "1"}'),
            (3, "landing/2026/04/01/01/a.json", '{"id": "3"}\n{"id": "4"}'), (4, "landing/2026/04/02/00/bad.json", "not JSON")]  # made up
    write_raw_files(spark.createDataFrame(rows, "line_id long, source_file string, value string"), store)
    assert scan_lines(spark, f"{store}/landing/2026/04/01/01/*").count() == 2
    found = lambda pattern: [tuple(r) for r in tables.tables_from_raw_json(spark, small, pattern, store).select("source_file", "event_id").orderBy("event_id").collect()]
    assert found(None) == [(rows[1][1], "1"), (rows[0][1], "2"), (rows[2][1], "3"), (rows[2][1], "4")]
    assert found("landing/2026/04/01/00/*") + found("landing/2026/04/01/01/*") == found(None)
    assert found("landing/2026/04/02/*/*") == []


def test_stored_hours_stay_and_new_ones_are_added(spark, medium, scratch):
    store, messages = f"{scratch}/hours", current.archive_versions(spark, medium)
    cut = F.date_trunc("hour", F.to_timestamp(F.lit("2026-02-10 05:00:00")))
    periods.add_hours(messages.where(F.col("arrival_ts") < cut), store)
    before = spark_rows(spark.read.parquet(store).drop("ids"))
    both = periods.add_hours(messages, store)
    assert before <= spark_rows(both.drop("ids"))
    assert spark_rows(periods.periods_of(both)) == spark_rows(periods.periods_of(periods.summed_hours(messages)))


def test_successor_is_the_next_event_of_that_name(spark):
    day = 86_400_000
    rows = [("a", 1, "x", "cancelled", 0), ("b", 1, "x", "upcoming", 0), ("d", 1, "x", "upcoming", 5), ("c", 1, "x", "upcoming", 5), ("e", 1, "x", "upcoming", 9),
            ("f", 1, "x", "cancelled", 9), ("g", 1, "x", "upcoming", 9 + 30 * day), ("h", 2, "x", "cancelled", 0), ("i", 2, "x", "upcoming", 30 * day + 1),
            ("j", None, "x", "cancelled", 0), ("k", None, "x", "upcoming", 1), ("l", 1, "x", "cancelled", None), ("m", 1, "x", None, 1)]
    events = spark.createDataFrame(rows, "event_id string, group_id long, event_name string, status string, time long")
    found = {r.event_id: (r.successor_id, r.moved_by_ms) for r in history.successors_of(events).collect()}
    assert found == {"a": ("c", 5), "f": ("g", 30 * day), "h": (None, None), "j": (None, None), "l": (None, None)}


def test_upsert_keeps_other_events_and_a_rerun_changes_nothing(spark, data_root, medium, scratch):
    out = f"{scratch}/upserted"
    small = current.current_events(spark, os.path.join(data_root, "sf0.001"), out)
    own = small.select("event_id").collect()
    first = spark_rows(current.current_events(spark, medium, out))
    assert {r[0] for r in own} <= {row[0] for row in first}
    assert spark_rows(current.current_events(spark, medium, out)) == first
    fresh = f"{scratch}/upserted-fresh"
    assert spark_rows(current.current_events(spark, medium, fresh)) == spark_rows(current.current_events(spark, medium, fresh))


def test_group_categories_beat_the_most_frequent_one(spark, data_root, scratch):
    out, root = f"{scratch}/group-categories", os.path.join(data_root, "sf0.1")
    found = groups.predict_group_categories(spark, root, out)
    assert found.count() == found.select("group_id").distinct().count()
    labelled = found.where("category_id is not null")
    majority = labelled.groupBy("category_id").count().agg(F.max("count")).first()[0] / labelled.count()
    accuracy = spark.read.parquet(f"{out}/accuracy").first()
    assert accuracy.n_test == labelled.count() >= 50 and accuracy.accuracy > majority
    trained = spark.read.parquet(f"{out}/groups").where("side = 'train'").select(F.col("category_id").alias("predicted_id"))
    assert found.join(trained, "predicted_id", "anti").isEmpty()


@pytest.mark.parametrize("labels,expected", [([None, None], None), ([7, 7, 7, 7, 7, 7, None], 7)])
def test_group_categories_with_few_labels(spark, scratch, labels, expected):
    rows = [(k, label, [0.5] * 3) for k, label in enumerate(labels)]
    found = groups.predict_categories(spark.createDataFrame(rows, "group_id long, category_id long, shares array<double>"), f"{scratch}/few-{expected}")
    assert {r.predicted_id for r in found.collect()} == {expected}
