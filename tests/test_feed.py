"""Feed-line validation, quarantine, monitoring and labelling jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedyard.functions.feed import classify_lines
from feedyard.plans import feed as f
from tests.helpers import assert_same_rows

FEED_QUERIES = [
    (f.parse_feed_lines, f.PARSE_FEED_LINES_SQL),
    (f.valid_messages, f.VALID_MESSAGES_SQL),
    (f.quarantine_feed_lines, f.QUARANTINE_FEED_LINES_SQL),
    (f.quarantine_summary, f.QUARANTINE_SUMMARY_SQL),
    (f.hourly_message_volume, f.HOURLY_MESSAGE_VOLUME_SQL),
    (f.redelivered_lines, f.REDELIVERED_LINES_SQL),
    (f.hourly_top_categories, f.HOURLY_TOP_CATEGORIES_SQL),
    (f.status_training_set, f.STATUS_TRAINING_SET_SQL),
    (f.category_training_set, f.CATEGORY_TRAINING_SET_SQL),
    (f.status_label_counts, f.STATUS_LABEL_COUNTS_SQL),
    (f.split_70_30, f.SPLIT_70_30_SQL),
    (f.feed_dashboard, f.FEED_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", FEED_QUERIES, ids=[j.__name__ for j, _ in FEED_QUERIES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same_rows(job(spark, root), root, sql)


# Lines made up for the test: two versions of event a, one of b and c, one line without
# an id, a line cut off after its id, a blank line and a line that is not JSON.
HAND_LINES = [
    '{"id":"a","mtime":1,"name":"Py Night","status":"upcoming","description":"Code","group":{"id":1,"name":"Coders","category":{"id":34,"name":"tech"}},"venue":{"name":"Library","city":"Oslo"}}',
    '{"id":"a","mtime":2,"name":"Py Night","status":"cancelled","description":"Off","group":{"id":1,"name":"Coders","category":{"id":34,"name":"tech"}},"venue":{"name":"Library","city":"Oslo"}}',
    '{"id":"b","mtime":3,"name":"Hike","status":"suggested","description":"Walk","group":{"id":2,"name":"Walkers","category":{"id":23,"name":"outdoors/adventure"}}}',
    '{"id":"c","mtime":4,"name":"Chat","status":"upcoming","group":{"id":3,"name":"Talkers"},"venue":{"name":"Library","city":"Lima"}}',
    '{"status":"upcoming","description":"no id"}',
    '{"id":"d","status":"upcoming","group":{"id":',
    "",
    "not json",
]


def hand_lines(spark):
    rows = [(i + 1, line) for i, line in enumerate(HAND_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, value string")


def test_hand_written_reasons(spark):
    got = {r.line_id: r.reason for r in classify_lines(hand_lines(spark)).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: "missing_id", 6: "malformed", 7: "blank", 8: "malformed"}


def test_mistyped_field_is_rejected_even_when_unused(spark):
    # A line with text in a number field: only the id is selected afterwards.
    lines = spark.createDataFrame([(1, '{"id":"m","duration":"long","name":"bad"}')], "line_id bigint, value string")
    classified = classify_lines(lines)
    assert classified.where("reason IS NULL").select("message.id").count() == 0
    assert [r.reason for r in classified.select("reason").collect()] == ["malformed"]


def test_strictness_beyond_the_reader(spark):
    # Made-up lines: numbers or objects in text fields, trailing content, two values.
    cases = {
        '{"id":123}': "malformed",
        '{"id":"a","venue":{"name":{"x":1}}}': "malformed",
        '{"id":"a"} trailing': "malformed",
        '{"id":"a"},{"id":"b"}': "malformed",
        '{"id":"a"}] {"id":"b"}': "malformed",
        '{"id":"a"}]': "malformed",
        '{"id":"a"},': "malformed",
        "{'id':'a'}": "malformed",
        '[{"id":"a"}]': "malformed",
        "null": "malformed",
        "{}": "missing_id",
        '{"id":null}': "missing_id",
        '{"id":""}': None,
        '  {"id":"x","group":{"group_lat":40}}  ': None,
        '{"id":"\\u00e9","extra":[1,2]}': None,
        " \t ": "blank",
    }
    lines = spark.createDataFrame(list(enumerate(cases)), "line_id bigint, value string")
    got = {r.value: r.reason for r in classify_lines(lines).collect()}
    assert got == cases


def test_valid_plus_rejected_equal_all_lines(spark, medium):
    total = f.feed(spark, medium).count()
    valid = f.valid_messages(spark, medium).count()
    rejected = f.quarantine_feed_lines(spark, medium).count()
    assert valid + rejected == total


def test_classification_survives_repartitioning(spark, medium):
    a = f.classified_feed(spark, medium).select("line_id", "reason")
    b = classify_lines(f.feed(spark, medium).repartition(7)).select("line_id", "reason")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_line_is_read_once_by_both_parsers(spark, medium):
    from tests.test_plans import plan_text

    plan = plan_text(f.valid_messages(spark, medium))
    tree = plan.split("\n\n")[0]
    assert plan.count("from_json(") == 2 and tree.count("Generate") == 1


def test_split_keeps_events_together_and_near_30_percent(spark, medium):
    sides = f.split_70_30(spark, medium).join(f.status_labelled(spark, medium), "line_id")
    mixed = sides.where(F.col("id").isNotNull()).groupBy("id").agg(F.countDistinct("side").alias("n"))
    assert mixed.where("n > 1").count() == 0
    n = sides.count()
    test = sides.where("side = 'test'").count()
    assert abs(test - 0.3 * n) <= 3 * (0.21 * n) ** 0.5 + 1
