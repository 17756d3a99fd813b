"""Landing the live feed: every line, unchanged, in hourly folders of its UTC arrival.

The file sink records committed files in its own log and the checkpoint
records source progress, so a stopped stream resumes where it stopped and
lands each line exactly once.  Readers of the store see only committed
files.  Lines are stored as Parquet (line id, arrival time and the line's
exact text), which keeps every byte, including blank and broken lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.plans.tables import build_from_lines
from feedyard.session import fresh_dir
from feedyard.sources.tables import stream_feed_lines
from feedyard.streaming.batches import run_to_end

HOUR_COLUMNS = ["year", "month", "day", "hour"]
LANDED_SCHEMA = "line_id BIGINT, arrival_ts TIMESTAMP, value STRING, year INT, month INT, day INT, hour INT"


def utc_hour_parts(ts: str) -> list[Column]:
    """Year, month, day and hour of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.floor(F.pmod(seconds, 86400) / 3600).cast("int").alias("hour"),
    ]


def land_lines(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True, files_per_hour: int = 4) -> StreamingQuery:
    """Start appending a stream of feed lines to ``store``, partitioned by UTC arrival hour.

    The lines of an hour meet in up to ``files_per_hour`` tasks, which bounds the files that a batch adds.
    """
    rows = lines.select("line_id", "arrival_ts", "value", *utc_hour_parts("arrival_ts"))
    rows = rows.repartition(*HOUR_COLUMNS, F.pmod(F.xxhash64("line_id"), F.lit(files_per_hour)))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*HOUR_COLUMNS)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(store)


def read_landed(spark: SparkSession, store: str) -> DataFrame:
    """Landed lines with their arrival time and their hour folder as integers."""
    return spark.read.schema(LANDED_SCHEMA).parquet(store)


def land_feed_hourly(
    spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Land ``feed_lines`` as a stream into an hourly store and return the landed rows."""
    base = fresh_dir(spark, "landing")
    store = store or f"{base}/store"
    run_to_end(land_lines(stream_feed_lines(spark, root), store, checkpoint or f"{base}/checkpoint"))
    return read_landed(spark, store).drop("arrival_ts")


def landed_hours(
    landed: DataFrame, from_hour: dt.datetime | None = None, to_hour: dt.datetime | None = None
) -> DataFrame:
    """Landed lines of the UTC hours from ``from_hour`` to before ``to_hour``; other hours' folders are not read.

    Times without a zone are UTC.
    """
    place = F.struct(*HOUR_COLUMNS)
    for hour, inside in ((from_hour, place.__ge__), (to_hour, place.__lt__)):
        if hour is not None:
            hour = hour.astimezone(dt.timezone.utc) if hour.tzinfo else hour
            landed = landed.where(inside(F.struct(*[F.lit(getattr(hour, c)).alias(c) for c in HOUR_COLUMNS])))
    return landed


def build_tables_from_landing(
    spark: SparkSession,
    root: str,
    from_hour: dt.datetime | None = None,
    to_hour: dt.datetime | None = None,
    store: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write the four message tables and the quarantine from a range of landed hours; return the events.

    Without ``store``, the feed under ``root`` is landed first.
    """
    if store is None:
        store = f"{fresh_dir(spark, 'landing')}/store"
        land_feed_hourly(spark, root, store)
    lines = landed_hours(read_landed(spark, store), from_hour, to_hour)
    return build_from_lines(lines, out or fresh_dir(spark, "landed-tables"), "line_id")["events"]


# Expected results as SQL for DuckDB.
LAND_FEED_HOURLY_SQL = """
SELECT line_id, value,
       CAST(year(arrival_ts AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(arrival_ts AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(arrival_ts AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(arrival_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM feed_lines
"""
