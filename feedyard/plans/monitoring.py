"""Monitoring of the raw feed: silences and delays per day, and the fields that really arrive."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.plans.feed import CLASSIFIED_FEED_SQL, feed, feed_messages
from feedyard.plans.sql_text import json_long

MINUTE = 60_000_000  # microseconds
DAY = 1440 * MINUTE


def longest_silences(times: DataFrame) -> DataFrame:
    """Per UTC day with at least one arrival: ``day`` and the longest wait for one of its arrivals.

    ``times`` has one column, ``at``, in microseconds.  Waits are taken within minutes, then between the minutes
    of a day, then between days, so that no task sorts more than a minute of arrivals or one row per day.
    """
    repeated = F.when(F.count("*") > 1, F.lit(0).cast("bigint"))
    spans = times.groupBy(F.col("at").alias("first")).agg(F.max("at").alias("last"), repeated.alias("silence"))
    for unit in (MINUTE, DAY):
        spans = (
            _with_waits(spans.withColumn("start", F.col("first") - F.pmod("first", F.lit(unit))), "start")
            .groupBy("start")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("silence").alias("silence"))
        )
    day = F.date_from_unix_date((F.col("start") / DAY).cast("int"))
    return _with_waits(spans).select(day.alias("day"), F.floor(F.col("silence") / 1000).alias("longest_silence_ms"))


def _with_waits(spans: DataFrame, *within: str) -> DataFrame:
    """Count the time since the span before as a silence of each span."""
    wait = F.col("first") - F.lag("last").over(Window.partitionBy(*within).orderBy("first"))
    return spans.withColumn("silence", F.greatest("silence", wait))


def delay_quantiles(delays: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Per ``day``: for each name the smallest ``delay`` that at least so many percent of delays do not exceed.

    Equal delays are counted before they are sorted, so a day costs as many rows as it has different delays.
    """
    counts = delays.where("delay is not null").groupBy("day", "delay").count()
    up_to = F.sum("count").over(Window.partitionBy("day").orderBy("delay"))
    ranked = counts.select("day", "delay", up_to.alias("up_to"), F.sum("count").over(Window.partitionBy("day")).alias("all"))
    smallest = [F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("delay"))).alias(n) for n, p in shares.items()]
    return ranked.groupBy("day").agg(*smallest)


def _day(at: Column) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: the feed's longest silence, and the median and 95th percentile of message delays.

    A silence belongs to the day on which it ends, and every line ends one.  Delays are those of valid lines with a
    modification time; one that does not fit a BIGINT is left out.
    """
    silences = longest_silences(feed(spark, root).select(F.unix_micros("arrival_ts").alias("at")))
    delay = F.try_subtract(F.unix_millis("arrival_ts"), F.col("mtime"))
    delays = feed_messages(spark, root).select(_day(F.col("arrival_ts")).alias("day"), delay.alias("delay"))
    return silences.join(delay_quantiles(delays, {"median_delay_ms": 50, "p95_delay_ms": 95}), "day", "left")


FEED_HEALTH_SQL = f"""
WITH waits AS (SELECT CAST(arrival_ts AS TIMESTAMP) AS arrived, epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (ORDER BY arrival_ts) AS wait
               FROM feed_lines),
silences AS (SELECT CAST(arrived AS DATE) AS day, max(wait) // 1000 AS longest_silence_ms FROM waits GROUP BY 1),
delays AS (SELECT CAST(CAST(arrival_ts AS TIMESTAMP) AS DATE) AS day, epoch_us(arrival_ts) // 1000 - {json_long('mtime')} AS delay
           FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL AND {json_long('mtime')} IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay) AS place, count(*) OVER (PARTITION BY day) AS n FROM delays)
SELECT day, longest_silence_ms, min(delay) FILTER (place * 100 >= n * 50) AS median_delay_ms,
       min(delay) FILTER (place * 100 >= n * 95) AS p95_delay_ms
FROM silences LEFT JOIN ranked USING (day) GROUP BY day, longest_silence_ms
"""


def _not_json(word: str) -> None:
    raise ValueError(word)


def _json_type(value: object) -> str:
    if value is None:
        return "null"
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "decimal"}
    return names[type(value)]


def field_types(line: str | None) -> list[tuple[str, str]]:
    """The path and JSON type of every field of a line that is one JSON object; nothing for other lines.

    Paths lead through nested objects, not into arrays.  Of a key that an object repeats, the last value counts.
    """
    try:
        # Only the kind of a number matters, so its digits are not converted.
        top = json.loads(line or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return []
    found, objects = [], [("", top)] if isinstance(top, dict) else []
    while objects:
        prefix, fields = objects.pop()
        for key, value in fields.items():
            path = prefix + key
            found.append((path, _json_type(value)))
            if isinstance(value, dict):
                objects.append((f"{path}.", value))
    return found


def field_profile(lines: DataFrame, value: str = "value") -> DataFrame:
    """How many lines hold a value of each JSON type at each path.

    Objects nest to any depth, which column expressions cannot follow; lines are therefore read in Arrow batches,
    and only the counts of a batch leave it.  A line counts once per path and type, even where keys holding dots
    give two of its fields the same path.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(field for line in batch.column(0).to_pylist() for field in set(field_types(line)))
            paths = [path.encode("utf-8", "replace").decode() for path, _ in counts]
            columns = [pa.array(paths, pa.string()), pa.array([kind for _, kind in counts], pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["path", "json_type", "lines"])

    counted = lines.select(value).mapInArrow(count, "path string, json_type string, lines bigint")
    return counted.groupBy("path", "json_type").agg(F.sum("lines").alias("lines"))


def feed_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field the raw feed holds, known to the message schema or not, with its JSON types and frequency."""
    return field_profile(feed(spark, root))
