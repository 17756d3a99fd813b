"""Alarms while the live feed is silent.

The state of the stream is the time of the latest line.  A timer runs out when no line has come for longer than the limit,
so an alarm needs no new line; a clock keeps micro-batches coming, also after a restart during a silence.  State, timer
and alarms are part of the stream's checkpoint: a restart neither loses nor repeats an alarm.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedyard.session import fresh_dir
from feedyard.sources.tables import stream_feed_lines

LIMIT = dt.timedelta(hours=1)
NOTICES = "silent_since bigint, resumed_at bigint"


def busy_spans(lines: DataFrame, limit_us: int) -> DataFrame:
    """First and last arrival in each span of ``limit_us`` microseconds, once for each task and batch of rows.

    Lines of one span are never farther apart than the limit, so these two tell all that matters, and few rows
    reach the state however many lines arrive.
    """

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = frame.groupby(frame["at"] // limit_us)["at"].agg(["min", "max"])
            yield pd.DataFrame({"first": spans["min"], "last": spans["max"]})

    return lines.select(F.unix_micros("arrival_ts").alias("at")).mapInPandas(work, "first bigint, last bigint")


def silence_notices(lines: DataFrame, limit: dt.timedelta = LIMIT, ended: bool = False) -> DataFrame:
    """A stream of notices: with ``resumed_at`` null an alarm during a silence, otherwise the end of a silence.

    Lines have to come in the order of their arrival, but for those of one micro-batch.  If lines were read late, an
    alarm may turn out wrong; its end then follows within the limit.  ``ended`` says that the lines are a finished
    table: then silence follows the last one, whatever the clock says.
    """
    limit_us = limit // dt.timedelta(microseconds=1)

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key == ("clock",):
            return
        last, raised = state.get if state.exists else (None, False)
        notices = []
        if state.hasTimedOut:
            notices.append((last, None))
            raised = True
        else:
            spans = pd.concat(list(frames)).sort_values(["first", "last"])
            for first, end in zip(spans["first"].tolist(), spans["last"].tolist(), strict=True):
                if last is not None and first > last and (raised or first - last > limit_us):
                    notices.append((last, first))
                    raised = False
                last = end if last is None else max(last, end)
        state.update((last, raised))
        if not raised:
            # Runs out in a later micro-batch without lines, so never while older lines wait to be read.
            left = 1 if ended else (last + limit_us) // 1000 + 1 - int(time.time() * 1000)
            state.setTimeoutDuration(max(left, 1))
        yield pd.DataFrame({"silent_since": [n[0] for n in notices], "resumed_at": pd.array([n[1] for n in notices], "Int64")})

    clock = lines.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    ticks = clock.select(F.lit(None).cast("bigint").alias("first"), F.lit(None).cast("bigint").alias("last"), F.lit("clock").alias("kind"))
    spans = busy_spans(lines, limit_us).withColumn("kind", F.lit("lines")).unionByName(ticks).groupBy("kind")
    return spans.applyInPandasWithState(watch, NOTICES, "last bigint, raised boolean", "append", GroupStateTimeout.ProcessingTimeTimeout)


def start_alarms(
    lines: DataFrame, out: str, checkpoint: str, limit: dt.timedelta = LIMIT, ended: bool = False, every: str = "10 seconds"
) -> StreamingQuery:
    """Watch a stream of feed lines and append notices to ``out``, each exactly once."""
    writer = silence_notices(lines, limit, ended).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(processingTime=every).start(out)


def run_until_silent(query: StreamingQuery) -> None:
    """Let a watch over an ended feed read all lines and raise the last alarm, then stop it."""

    def without_lines(progress: dict) -> bool:
        # Timers run out in such a micro-batch.
        lines = [s["numInputRows"] for s in progress["sources"] if not s["description"].startswith("RateStream")]
        return "addBatch" in progress["durationMs"] and not any(lines)

    # After a restart, the first micro-batch may repeat one that was planned before the latest lines came.
    while not any(map(without_lines, query.recentProgress[1:])):
        if query.awaitTermination(1):
            raise RuntimeError("the watch ended early")
    query.stop()


def read_silences(spark: SparkSession, out: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """One row per silence longer than ``limit``; ``resumed_at`` is null while it lasts."""
    found = spark.read.schema(NOTICES).parquet(out).groupBy("silent_since").agg(F.max("resumed_at").alias("resumed_at"))
    limit_us = limit // dt.timedelta(microseconds=1)
    found = found.where(F.col("resumed_at").isNull() | (F.col("resumed_at") - F.col("silent_since") > limit_us))
    return found.select(
        F.timestamp_micros("silent_since").alias("silent_since"),
        F.timestamp_micros(F.col("silent_since") + limit_us).alias("alarm_at"),
        F.timestamp_micros("resumed_at").alias("resumed_at"),
    )


def silence_alarms(spark: SparkSession, root: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Watch ``feed_lines`` as a stream; every silence longer than ``limit``, the one after the last line included."""
    base = fresh_dir(spark, "silences")
    run_until_silent(start_alarms(stream_feed_lines(spark, root), f"{base}/notices", f"{base}/checkpoint", limit, True, "0 seconds"))
    return read_silences(spark, f"{base}/notices", limit)


# Expected result as SQL for DuckDB.
SILENCE_ALARMS_SQL = """
SELECT arrival_ts AS silent_since, arrival_ts + INTERVAL 1 HOUR AS alarm_at, resumed_at
FROM (SELECT arrival_ts, lead(arrival_ts) OVER (ORDER BY arrival_ts) AS resumed_at FROM feed_lines)
WHERE resumed_at IS NULL OR resumed_at - arrival_ts > INTERVAL 1 HOUR
"""
