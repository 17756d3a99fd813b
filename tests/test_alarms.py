"""Silence alarms: once per silence, without a new line, however the stream is cut."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from feedyard.schema import FEED_LINE_SCHEMA
from feedyard.streaming import alarms
from tests.helpers import assert_same_rows
from tests.test_streaming import FeedDrip


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    assert_same_rows(alarms.silence_alarms(spark, root), root, alarms.SILENCE_ALARMS_SQL)


def test_restarts_neither_lose_nor_repeat_an_alarm(spark, medium, scratch):
    drip, out = FeedDrip(spark, medium), f"{scratch}/alarms/notices"
    for released in (1, 3, 3, 4):
        drip.release(released)
        alarms.run_until_silent(alarms.start_alarms(drip.stream(spark), out, f"{scratch}/alarms/checkpoint", ended=True, every="0 seconds"))
    assert_same_rows(alarms.read_silences(spark, out), medium, alarms.SILENCE_ALARMS_SQL)
    notices = spark.read.schema(alarms.NOTICES).parquet(out)
    assert notices.where("resumed_at is null").count() == notices.where("resumed_at is null").select("silent_since").distinct().count()


def test_a_repeated_micro_batch_hides_no_new_lines(spark, medium, scratch):
    """A watch that stops before it commits a micro-batch without lines repeats it first, though new lines wait."""
    drip, out, checkpoint = FeedDrip(spark, medium), f"{scratch}/repeated/notices", f"{scratch}/repeated/checkpoint"
    drip.release(3)
    alarms.run_until_silent(alarms.start_alarms(drip.stream(spark), out, checkpoint, ended=True, every="0 seconds"))
    planned, committed = (max(int(n) for n in os.listdir(f"{checkpoint}/{log}") if n.isdigit()) for log in ("offsets", "commits"))
    if planned == committed:
        # Made up for the test: a next micro-batch that was planned, without lines, and never committed.
        shutil.copy(f"{checkpoint}/offsets/{planned}", f"{checkpoint}/offsets/{planned + 1}")
    drip.release(4)
    alarms.run_until_silent(alarms.start_alarms(drip.stream(spark), out, checkpoint, ended=True, every="0 seconds"))
    assert_same_rows(alarms.read_silences(spark, out), medium, alarms.SILENCE_ALARMS_SQL)


def test_an_alarm_waits_for_the_limit_and_needs_no_line(spark, scratch):
    source, out = f"{scratch}/quiet/lines", f"{scratch}/quiet/notices"
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(1, now, "f", "{}")], FEED_LINE_SCHEMA).write.parquet(source)
    lines, limit = spark.readStream.schema(FEED_LINE_SCHEMA).parquet(source), dt.timedelta(seconds=15)
    query = alarms.start_alarms(lines, out, f"{scratch}/quiet/checkpoint", limit, every="0 seconds")
    try:
        found = []
        while not found:
            assert query.isActive and dt.datetime.now(dt.timezone.utc) - now < dt.timedelta(seconds=90)
            query.awaitTermination(1)
            found = alarms.read_silences(spark, out, limit).selectExpr("unix_micros(silent_since)", "resumed_at").collect()
        assert dt.datetime.now(dt.timezone.utc) - now > limit
    finally:
        query.stop()
    assert [tuple(row) for row in found] == [(int(now.timestamp() * 1_000_000 + 0.5), None)]


def test_an_empty_feed_raises_nothing(spark, scratch):
    root = f"{scratch}/no-lines"
    spark.createDataFrame([], FEED_LINE_SCHEMA).write.parquet(f"{root}/feed_lines.parquet")
    assert alarms.silence_alarms(spark, root).count() == 0
