"""Replay-safe micro-batch sinks.

``foreachBatch`` runs at least once per batch: after a failure the same batch
(same id, same rows) runs again.  Each batch therefore overwrites its own
folder ``<table>/batch_id=<id>`` instead of appending, so a replay replaces
what a failed attempt may have left and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedyard.sources.files import folder_numbers


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All batches of a table, without the batch column."""
    return spark.read.parquet(table).drop("batch_id")


def last_batch_id(spark: SparkSession, table: str) -> int | None:
    """Greatest batch id written under ``table`` (from the folder names), or None."""
    return max(folder_numbers(spark, table, "batch_id"), default=None)


def read_last_batch(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows written by the most recent batch; none if the stream had no input yet."""
    last = last_batch_id(spark, table)
    return spark.createDataFrame([], schema) if last is None else spark.read.parquet(batch_path(table, last))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
