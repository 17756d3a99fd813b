"""Feed monitoring, recovery of mistyped lines and the event directory, on made-up lines and the test tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from feedyard.functions.feed import classify_lines, recover_lines
from feedyard.plans import current, feed, history, monitoring
from tests.helpers import assert_same_rows


def test_health_equals_sql(spark, medium):
    assert_same_rows(monitoring.feed_health(spark, medium), medium, monitoring.FEED_HEALTH_SQL)


def test_delay_quantiles_with_repeats_and_extremes(spark):
    days = {1: [5], 2: [-70_000, -1, 0, 1, 59_999, 60_000, 60_000, 2**63 - 1], 3: [-(2**63), 7, 7, 8] * 5, 4: list(range(0, 3_000_000, 7001))}
    rows = [(day, delay) for day, delays in days.items() for delay in [*delays, None]]
    found = monitoring.delay_quantiles(spark.createDataFrame(rows, "day int, delay long"), {"half": 50, "most": 95}).collect()
    smallest = lambda delays, p: next(d for k, d in enumerate(sorted(delays), 1) if k * 100 >= len(delays) * p)
    assert {r.day: (r.half, r.most) for r in found} == {day: (smallest(d, 50), smallest(d, 95)) for day, d in days.items()}


def test_a_silence_counts_on_the_day_it_ends(spark):
    day, second = 86_400_000_000, 1_000_000
    arrivals = [day + 5 * second, 4 * day + 1500, 4 * day + 1500, 4 * day + 90 * second, 5 * day]
    found = monitoring.longest_silences(spark.createDataFrame([(a,) for a in arrivals], "at bigint")).collect()
    assert {r.day: r.longest_silence_ms for r in found} == {
        dt.date(1970, 1, 2): None,
        dt.date(1970, 1, 5): (3 * day - 5 * second + 1500) // 1000,
        dt.date(1970, 1, 6): 86_310_000,
    }


def test_quantiles_are_delays_that_occur(spark):
    delays = spark.createDataFrame([("a", d) for d in (5, 1, 1, 9)] + [("b", None), ("c", -3)], "day string, delay bigint")
    found = monitoring.delay_quantiles(delays, {"half": 50, "most": 95})
    assert {tuple(r) for r in found.collect()} == {("a", 1, 9), ("c", -3, -3)}


def test_fields_and_types(spark):
    # Made-up lines; all but the first three are no single JSON object.
    lines = [
        '{"id":"a","n":1,"group":{"id":1.5,"Id":null},"list":[{"x":1}]}',
        ' {"list":[],"\\u006e":2e3,"group":{"id":7}} ',
        '{"n":true,"n":12345678901234567890123,"":{}}',
        '{"id":"a"} {"id":"b"}',
        '{"id":NaN}',
        '[{"id":1}]',
        "",
        None,
    ]
    found = monitoring.field_profile(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert {(r.path, r.json_type): r.lines for r in found.collect()} == {
        ("id", "string"): 1,
        ("n", "integer"): 2,
        ("n", "decimal"): 1,
        ("group", "object"): 2,
        ("group.id", "decimal"): 1,
        ("group.id", "integer"): 1,
        ("group.Id", "null"): 1,
        ("list", "array"): 2,
        ("", "object"): 1,
    }


def test_profile_counts_every_message_id(spark, medium):
    profile = monitoring.feed_schema_profile(spark, medium)
    texts = profile.where("path = 'id' and json_type = 'string'").first().lines
    recovered = feed.recover_quarantined_lines(spark, medium)
    assert texts >= feed.valid_messages(spark, medium).count()
    assert recovered.join(feed.valid_messages(spark, medium), "line_id", "semi").isEmpty()


def test_recovered_lines(spark):
    # Made-up lines with mistyped fields.
    lines = [
        '{"id":12.50,"duration":"3600","name":true,"status":"ok","yes_rsvp_count":"4.0"}',
        '{"id":"b","mtime":"99999999999999999999","time":-5,"name":{"x":1},"group":"{\\"id\\":1}","venue":{"name":7}}',
        '{"id":"c","duration":"x","name":"[draft]","group":{"id":"8","category":3}}',
        '{"id":"fine"}',
        '{"name":"' + '\\\\\\" 5,' * 20000 + '","id":-1e+2,"url":"x 1"}',
        '{"id":null,"duration":"1"}',
        '{"id":"d","duration":"1"',
        '{"id":"d","duration":"1"} 2',
        '[{"id":"d"}]',
        '"{}"',
        "",
    ]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    found = {r.line_id: r.asDict() for r in recover_lines(classify_lines(rows)).collect()}
    assert found.pop(4)["event_name"] == '\\" 5,' * 20000
    values = {k: {n: v for n, v in row.items() if v is not None and n != "line_id"} for k, row in found.items()}
    assert values == {
        0: {"event_id": "12.50", "duration": 3600, "event_name": "true", "status": "ok"},
        1: {"event_id": "b", "time": -5, "venue_name": "7"},
        2: {"event_id": "c", "event_name": "[draft]", "group_id": 8},
    }


def test_directory(spark, medium):
    found = history.event_directory(spark, medium)
    assert_same_rows(found.drop("venue_key"), medium, history.EVENT_DIRECTORY_SQL)
    keys = Counter(r.venue_key for r in current.current_venues(spark, medium).select("venue_key").collect())
    used = {r.venue_key for r in found.select("venue_key").where("venue_key is not null").distinct().collect()}
    assert used and all(keys[k] == 1 for k in used)
