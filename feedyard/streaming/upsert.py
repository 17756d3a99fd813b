"""Streaming upsert of feed versions into the current-events table.

The table is a base and the deltas since: each micro-batch writes only the
latest version of the events it holds, in proportion to its own size, and
readers choose the latest of base and deltas.  ``compact`` merges the deltas
into a new base.  Because the latest-version order is total, the result does
not depend on how the stream is cut into batches, late old versions never
replace newer ones, and a replayed batch rewrites its own delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedyard.functions.feed import classify_lines, expand_message, valid_lines
from feedyard.operators.latest import merge_latest
from feedyard.plans.current import (
    CURRENT_EVENTS_SQL,
    EVENT_PAYLOAD,
    archive_versions,
    current_events_of,
    feed_versions,
)
from feedyard.session import fresh_dir
from feedyard.sources.files import folder_numbers
from feedyard.sources.tables import stream_feed_lines
from feedyard.streaming.batches import batch_path, last_batch_id, run_to_end, write_batch

OUTPUT_COLUMNS = ["event_id", "mtime", "status", "event_name", "group_id", "venue_name", "yes_rsvp_count"]


def _bases(out: str) -> str:
    return f"{out}/bases"


def _deltas(out: str) -> str:
    return f"{out}/deltas"


def apply_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the latest version of each event in one micro-batch of feed lines."""
    versions = feed_versions(expand_message(valid_lines(classify_lines(batch)), "line_id", "arrival_ts"))
    write_batch(current_events_of(versions), _deltas(out), batch_id)


def write_seed(current: DataFrame, out: str) -> None:
    """Write the starting current rows (for example, built from the archive)."""
    current.write.mode("overwrite").parquet(f"{_bases(out)}/through=-1")


def compact(spark: SparkSession, out: str) -> None:
    """Merge all deltas so far into a new base; what readers see stays the same."""
    last = last_batch_id(spark, _deltas(out))
    if last is not None and last not in folder_numbers(spark, _bases(out), "through"):
        read_current(spark, out, last).write.mode("overwrite").parquet(f"{_bases(out)}/through={last}")


def start_upsert(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming upsert of feed lines into the current-events table under ``out``."""
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, out: str, last: int | None = None) -> DataFrame:
    """The current events after all batches, or after batch ``last``."""
    base = max(folder_numbers(spark, _bases(out), "through"))
    rows = spark.read.parquet(f"{_bases(out)}/through={base}")
    batches = [n for n in folder_numbers(spark, _deltas(out), "batch_id") if n > base and (last is None or n <= last)]
    if not batches:
        return rows
    deltas = spark.read.parquet(*[batch_path(_deltas(out), n) for n in batches])
    return merge_latest(rows, deltas, "event_id", list(EVENT_PAYLOAD))


def incremental_current_events(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Seed from the archive, stream ``feed_lines`` through the upsert, return current events."""
    base = fresh_dir(spark, "current-events")
    out = out or f"{base}/table"
    write_seed(current_events_of(archive_versions(spark, root)), out)
    run_to_end(start_upsert(stream_feed_lines(spark, root), out, checkpoint or f"{base}/checkpoint"))
    return read_current(spark, out).select(*OUTPUT_COLUMNS)


# Expected results as SQL for DuckDB.
INCREMENTAL_CURRENT_EVENTS_SQL = f"SELECT {', '.join(OUTPUT_COLUMNS)} FROM ({CURRENT_EVENTS_SQL})"
