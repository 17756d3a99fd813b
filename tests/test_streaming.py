"""Streaming jobs: results equal the batch definitions however the stream is cut or restarted."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from feedyard.plans.current import archive_versions, current_events_of
from feedyard.sources.tables import read_table, stream_feed_lines
from feedyard.streaming import etl, landing, live, upsert
from feedyard.streaming.batches import run_to_end
from tests.helpers import assert_same_rows

STREAM_QUERIES = [
    (landing.land_feed_hourly, landing.LAND_FEED_HOURLY_SQL),
    (etl.incremental_message_tables, etl.INCREMENTAL_MESSAGE_TABLES_SQL),
    (live.streaming_message_counts, live.STREAMING_MESSAGE_COUNTS_SQL),
    (live.streaming_top_categories, live.STREAMING_TOP_CATEGORIES_SQL),
    (upsert.incremental_current_events, upsert.INCREMENTAL_CURRENT_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_QUERIES, ids=[j.__name__ for j, _ in STREAM_QUERIES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same_rows(job(spark, root), root, sql)


class FeedDrip:
    """A source folder that receives the feed in chunks, one Parquet file each."""

    def __init__(self, spark, root, chunks=4):
        self.root = tempfile.mkdtemp(prefix="drip-")
        self.folder = os.path.join(self.root, "feed_lines.parquet")
        os.makedirs(self.folder)
        lines = read_table(spark, root, "feed_lines")
        bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
        step = (bounds[1] - bounds[0]) // chunks + 1
        self.files = []
        for i in range(chunks):
            part = tempfile.mkdtemp(prefix="chunk-")
            lo = bounds[0] + i * step
            lines.where((F.col("line_id") >= lo) & (F.col("line_id") < lo + step)).coalesce(1).write.mode(
                "overwrite"
            ).parquet(part)
            self.files.append(glob.glob(os.path.join(part, "part-*.parquet"))[0])

    def release(self, n):
        for i, path in enumerate(self.files[:n]):
            target = os.path.join(self.folder, f"part-{i:05d}.parquet")
            if not os.path.exists(target):
                shutil.copy(path, target)
                # The stream takes files in the order of their times.
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    def stream(self, spark):
        return stream_feed_lines(spark, self.root, max_files=1)


def test_landing_resumes_without_loss_or_repeats(spark, medium, scratch):
    drip = FeedDrip(spark, medium)
    store, ck = f"{scratch}/land/store", f"{scratch}/land/ck"
    drip.release(1)
    run_to_end(landing.land_lines(drip.stream(spark), store, ck))
    drip.release(4)
    run_to_end(landing.land_lines(drip.stream(spark), store, ck))
    run_to_end(landing.land_lines(drip.stream(spark), store, ck))
    assert_same_rows(landing.read_landed(spark, store).drop("arrival_ts"), medium, landing.LAND_FEED_HOURLY_SQL)


def test_incremental_tables_equal_batch_and_replay_adds_nothing(spark, medium, scratch):
    drip = FeedDrip(spark, medium)
    out, ck = f"{scratch}/inc/tables", f"{scratch}/inc/ck"
    drip.release(2)
    run_to_end(etl.start_incremental_etl(drip.stream(spark), out, ck))
    drip.release(4)
    run_to_end(etl.start_incremental_etl(drip.stream(spark), out, ck))
    # Replay a finished batch as a failed attempt would: it must not add rows.
    etl.apply_batch(spark.read.parquet(drip.files[1]), 1, out)
    tables = etl.read_message_tables(spark, out)
    assert_same_rows(tables["events"], medium, etl.INCREMENTAL_MESSAGE_TABLES_SQL)
    total = read_table(spark, medium, "feed_lines").count()
    assert tables["events"].count() + tables["quarantine"].count() == total
    assert len({df.count() for name, df in tables.items() if name != "quarantine"}) == 1


def test_live_totals_and_categories_survive_restarts(spark, medium, scratch):
    drip = FeedDrip(spark, medium)
    messages, totals, top = f"{scratch}/live/messages", f"{scratch}/live/totals", f"{scratch}/live/top"
    for n in (1, 3, 4, 4):
        drip.release(n)
        run_to_end(live.start_parsed_messages(drip.stream(spark), messages, f"{scratch}/live/ck0"))
        parsed = live.message_stream(spark, messages)
        run_to_end(live.start_message_counts(parsed, totals, f"{scratch}/live/ck1"))
        run_to_end(live.start_top_categories(live.message_stream(spark, messages), top, f"{scratch}/live/ck2"))
    assert_same_rows(live.read_message_counts(spark, totals), medium, live.STREAMING_MESSAGE_COUNTS_SQL)
    assert_same_rows(spark.read.parquet(top).where(
        F.col("batch_id") == spark.read.parquet(top).agg(F.max("batch_id")).first()[0]
    ).drop("batch_id"), medium, live.STREAMING_TOP_CATEGORIES_SQL)


def test_upsert_is_independent_of_batching(spark, medium, scratch):
    drip = FeedDrip(spark, medium)
    out = f"{scratch}/upsert/table"
    upsert.write_seed(current_events_of(archive_versions(spark, medium)), out)
    drip.release(1)
    run_to_end(upsert.start_upsert(drip.stream(spark), out, f"{scratch}/upsert/ck"))
    drip.release(4)
    run_to_end(upsert.start_upsert(drip.stream(spark), out, f"{scratch}/upsert/ck"))
    current = upsert.read_current(spark, out).select(*upsert.OUTPUT_COLUMNS)
    assert_same_rows(current, medium, upsert.INCREMENTAL_CURRENT_EVENTS_SQL)


def test_upsert_replayed_batch_changes_nothing(spark, medium, scratch):
    drip = FeedDrip(spark, medium, chunks=2)
    out = f"{scratch}/upsert-replay/table"
    upsert.write_seed(current_events_of(archive_versions(spark, medium)), out)
    first, second = (spark.read.parquet(path) for path in drip.files)
    upsert.apply_batch(first, 0, out)
    upsert.apply_batch(second, 1, out)
    before = sorted(map(tuple, upsert.read_current(spark, out).select(*upsert.OUTPUT_COLUMNS).collect()))
    upsert.apply_batch(second, 1, out)
    after = sorted(map(tuple, upsert.read_current(spark, out).select(*upsert.OUTPUT_COLUMNS).collect()))
    assert after == before
    assert_same_rows(upsert.read_current(spark, out).select(*upsert.OUTPUT_COLUMNS), medium,
                     upsert.INCREMENTAL_CURRENT_EVENTS_SQL)
