"""Operators on small hand-built rows, including odd ones (NULLs, ties, hot values)."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pyspark.sql.types import StructType

from feedyard.operators.duplicates import redelivered
from feedyard.operators.profile import class_counts, table_profile
from feedyard.operators.ranking import top_k
from feedyard.plans.dashboard import dashboard
from feedyard.schema import EXTRACT_SCHEMA, MESSAGE_TYPE
from feedyard.sources.csv import read_csv, write_csv


def test_top_k_ties_and_null(spark):
    rows = [("b",), ("a",), (None,), ("a",), ("b",), (None,), ("c",), ("B",), (" a",)]
    df = spark.createDataFrame(rows, "v string")
    got = [tuple(r) for r in top_k(df, "v", "v", 3).collect()]
    assert got == [("a", 2), ("b", 2), (None, 2)]
    assert [tuple(r) for r in top_k(df, "v", "v", 10).collect()][-3:] == [(" a", 1), ("B", 1), ("c", 1)]


def _message(mid, event_id, name=None, group=None, venue=None):
    return {"id": event_id, "name": name, "group": group, "venue": venue, "msg_id": mid}


def test_dashboard_on_odd_messages(spark):
    # Messages made up for the test: a hot group, a city with a stray space, no venues.
    schema = StructType(list(MESSAGE_TYPE.fields)).add("msg_id", "long")
    hot_group = {"id": 7, "name": "Hot", "city": "Oslo", "country": "no", "category": {"id": 1, "name": "tech"}}
    rows = [
        _message(1, "e1", "A", hot_group, {"name": "Hall", "city": "Oslo", "country": "no"}),
        _message(2, "e1", "A", hot_group, None),
        _message(3, "e2", "B", {"id": 8, "name": "Other", "city": "Oslo "}, None),
        _message(4, "", None, None, None),
        _message(5, None, "dropped", hot_group, None),
    ]
    df = spark.createDataFrame(rows, schema)
    snap = {(r.metric, r.rank): (r.value, r["count"]) for r in dashboard(df, dt.date(2026, 4, 1)).collect()}
    assert snap[("total_events", None)] == (None, 4)
    assert snap[("unique_events", None)] == (None, 3)
    # tech and NULL tie at two messages; the non-NULL value ranks first.
    assert snap[("top_categories", 1)] == ("tech", 2) and snap[("top_categories", 2)] == (None, 2)
    assert snap[("top_group_cities", 1)] == ("Oslo", 2) and snap[("top_group_cities", 2)] == ("Oslo ", 1)
    assert snap[("top_venue_names", 1)] == (None, 3)


def test_redelivered_with_a_hot_value(spark):
    # Made-up lines: a keep-alive repeated on a third of all lines, blank copies and one exact pair.
    base = dt.datetime(2026, 4, 1)
    values = ["keep-alive"] * 30 + [""] * 3 + ["{}"] * 2 + [f"line {i}" for i in range(55)] + ["line 1"]
    rows = [(i, base + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, value string").repartition(5)
    got = {r.first_line_id: (r.copies, r.first_arrival, r.last_arrival) for r in redelivered(df).collect()}
    want = {}
    for value, n in Counter(values).items():
        if n >= 2:
            ids = [i for i, v in enumerate(values) if v == value]
            want[min(ids)] = (n, base + dt.timedelta(minutes=min(ids)), base + dt.timedelta(minutes=max(ids)))
    assert got == want


def test_profile_and_class_counts_with_nulls(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "", "tech"), (3, None, "tech"), (4, "y", "art")], "a long, b string, category string")
    prof = [tuple(r) for r in table_profile(df).collect()]
    assert prof == [("a", "bigint", 4, 4), ("b", "string", 3, 4), ("category", "string", 3, 4)]
    assert [tuple(r) for r in class_counts(df, "category").collect()] == [("tech", 2), ("art", 1)]


def test_csv_round_trip_of_odd_text(spark, scratch):
    # Made-up export rows with quotes, commas, CR/LF, spaces, non-ASCII, empty strings and NULLs.
    rows = [
        (1, "e1", 5, "Café \"Club\"", "tech", "upcoming", 'He said "hi", then\r\nleft'),
        (2, None, None, None, None, None, None),
        (3, "", 0, "", "", "", ""),
        (4, " e4 ", -1, "  lead", "outdoors/adventure", "past", "line1\nline2\rline3"),
        (5, "e5", 9, "Über", "tech", "suggested", "a,b,,c\"\""),
    ]
    df = spark.createDataFrame(rows, EXTRACT_SCHEMA).repartition(3)
    path = os.path.join(scratch, "odd-csv")
    write_csv(df, path)
    back = read_csv(spark, path, EXTRACT_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
