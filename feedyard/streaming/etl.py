"""Incremental ETL: new feed lines become rows of the four message tables.

Each micro-batch is parsed once into a staging table and projected into the
events, categories, groups and venues tables and the quarantine, every table
receiving the batch as its own ``batch_id`` folder (see
:mod:`feedyard.streaming.batches`).  Progress is checkpointed, so only lines
not yet processed are read, and a replayed batch rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.operators.flatten import message_tables
from feedyard.operators.staging import stage_parsed_lines
from feedyard.plans.tables import BUILD_MESSAGE_TABLES_SQL
from feedyard.schema import MESSAGE_TABLES
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder
from feedyard.sources.tables import stream_feed_lines
from feedyard.streaming.batches import read_batches, run_to_end, write_batch

TABLES = [*MESSAGE_TABLES, "quarantine"]


def apply_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write one micro-batch of feed lines into every table under ``out``."""
    staged, folder = stage_parsed_lines(batch)
    valid = staged.where(F.col("part") == "valid").select("message.*")
    tables = message_tables(valid)
    tables["quarantine"] = staged.where(F.col("part") == "rejected").select("line_id", "reason", "value", "arrival_ts")
    for name, df in tables.items():
        write_batch(df, f"{out}/{name}", batch_id)
    remove_working_folder(batch.sparkSession, folder)


def start_incremental_etl(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the incremental ETL of a stream of feed lines into the tables under ``out``."""
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_message_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """All batches of each table, as one table each."""
    return {name: read_batches(spark, f"{out}/{name}") for name in TABLES}


def incremental_message_tables(
    spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the incremental ETL over ``feed_lines`` as a stream; return the events table."""
    base = fresh_dir(spark, "incremental-tables")
    out = out or f"{base}/tables"
    run_to_end(start_incremental_etl(stream_feed_lines(spark, root), out, checkpoint or f"{base}/checkpoint"))
    return read_message_tables(spark, out)["events"]


# Expected result as SQL for DuckDB: the same rows as the batch ETL's events table.
INCREMENTAL_MESSAGE_TABLES_SQL = BUILD_MESSAGE_TABLES_SQL
