"""Live dashboard figures maintained by stateful streaming aggregations.

Raw lines are parsed once by a stream that writes valid messages to a
Parquet file sink (exactly once, through the sink's log); the live figures
are streams over those messages, so every consumer reads columns instead of
parsing JSON again.  State lives in the checkpoint's state store,
partitioned by key across the cluster, so counts survive restarts and the
distinct-id set is never held by one task.  Each batch's complete result
(one row per metric or category) is written by a replay-safe sink; readers
take the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from feedyard.functions.feed import classify_lines, expand_message, valid_lines
from feedyard.operators.ranking import rank_counts
from feedyard.plans.feed import CLASSIFIED_FEED_SQL
from feedyard.schema import MESSAGE_TYPE
from feedyard.session import fresh_dir
from feedyard.sources.tables import stream_feed_lines
from feedyard.streaming.batches import read_last_batch, run_to_end, write_batch


MESSAGE_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("arrival_ts", TimestampType()), *MESSAGE_TYPE.fields]
)


def start_parsed_messages(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse a stream of feed lines once and append its valid messages to ``out``."""
    messages = expand_message(valid_lines(classify_lines(lines)), "line_id", "arrival_ts")
    writer = messages.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def message_stream(spark: SparkSession, messages: str) -> DataFrame:
    """The valid messages written by :func:`start_parsed_messages`, as a stream."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(messages)


def running_totals(messages: DataFrame) -> DataFrame:
    """Streaming ``(metric, count)``: all valid messages, and distinct ids among them.

    Distinct ids come from a streaming de-duplication on the id, whose state
    is the set of ids seen so far, spread over the state store's partitions.
    """
    ids = messages.select("id")
    every = ids.select(F.lit("total_events").alias("metric"), "id")
    first = ids.dropDuplicates(["id"]).select(F.lit("unique_events").alias("metric"), "id")
    return every.unionByName(first).groupBy("metric").count()


def category_counts(messages: DataFrame) -> DataFrame:
    """Streaming message counts per exact category name (NULL is a name of its own)."""
    return messages.groupBy(F.col("group.category.name").alias("category_name")).count()


def _start_complete(agg: DataFrame, out: str, checkpoint: str, shape, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(shape(df), out, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_message_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the live totals over a stream of parsed messages."""
    return _start_complete(running_totals(lines), out, checkpoint, lambda df: df, available_now)


def read_message_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest live totals as one row."""
    latest = read_last_batch(spark, out, "metric string, count bigint")
    return latest.agg(
        F.coalesce(F.max(F.when(F.col("metric") == "total_events", F.col("count"))), F.lit(0)).alias("total_events"),
        F.coalesce(F.max(F.when(F.col("metric") == "unique_events", F.col("count"))), F.lit(0)).alias("unique_events"),
    )


def parse_feed_stream(spark: SparkSession, root: str, base: str) -> str:
    """Parse ``feed_lines`` as a stream into ``<base>/messages``; return that folder."""
    messages = f"{base}/messages"
    run_to_end(start_parsed_messages(stream_feed_lines(spark, root), messages, f"{base}/parse-checkpoint"))
    return messages


def streaming_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the live totals over ``feed_lines`` as a stream; return the final row."""
    base = fresh_dir(spark, "live-totals")
    messages = parse_feed_stream(spark, root, base)
    run_to_end(start_message_counts(message_stream(spark, messages), f"{base}/totals", f"{base}/checkpoint"))
    return read_message_counts(spark, f"{base}/totals")


def start_top_categories(lines: DataFrame, out: str, checkpoint: str, k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Start the live top-k categories over a stream of parsed messages."""
    return _start_complete(
        category_counts(lines), out, checkpoint, lambda df: rank_counts(df, "category_name", k), available_now
    )


def streaming_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Run the live top-ten categories over ``feed_lines`` as a stream; return the final ranking."""
    base = fresh_dir(spark, "live-categories")
    messages = parse_feed_stream(spark, root, base)
    run_to_end(start_top_categories(message_stream(spark, messages), f"{base}/top", f"{base}/checkpoint"))
    return read_last_batch(spark, f"{base}/top", "category_name string, count bigint")


# Expected results as SQL for DuckDB.
_VALID_FEED = f"SELECT * FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL"

STREAMING_MESSAGE_COUNTS_SQL = f"""
SELECT count(*) AS total_events, count(DISTINCT json_extract_string(j, '$.id')) AS unique_events FROM ({_VALID_FEED})
"""

STREAMING_TOP_CATEGORIES_SQL = f"""
SELECT json_extract_string(j, '$.group.category.name') AS category_name, count(*) AS count FROM ({_VALID_FEED})
GROUP BY 1 ORDER BY count DESC, 1 ASC NULLS LAST LIMIT 10
"""
