"""Dashboard totals: message counts and distinct event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the Theta sketch's nominal entries: it keeps the 16,384 smallest
# value hashes, so it is exact below that many distinct values and has a
# relative standard error near 1 / sqrt(16384) = 0.8% above it (5% is six).
SKETCH_LG_ENTRIES = 14


def with_id(messages: DataFrame, id_column: str = "id") -> DataFrame:
    """Messages that carry an event id; the empty string counts as one."""
    return messages.where(F.col(id_column).isNotNull())


def message_totals(messages: DataFrame, id_column: str = "id") -> DataFrame:
    """One row: ``total_events`` (messages with an id) and ``unique_events``."""
    valid = with_id(messages, id_column)
    return valid.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct(F.col(id_column)).alias("unique_events"),
    )


def approx_distinct(column: str):
    """Estimated number of distinct values of ``column`` (Theta sketch).

    The sketch retains the smallest hashes of the values seen, so its result
    is a function of the set of values alone: row order, repeats and
    partitioning do not change it.  Partial sketches are merged before the
    shuffle, so a hot value or group costs one sketch per map task.  The
    sketch skips empty strings, so every value gets the same one-character
    prefix first: the empty string then counts as a value like any other.
    """
    prefixed = F.concat(F.lit("#"), F.col(column).cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(prefixed, SKETCH_LG_ENTRIES))


def approx_unique_events(messages: DataFrame, id_column: str = "id") -> DataFrame:
    """One row: the estimated number of distinct ids among messages with an id."""
    valid = with_id(messages, id_column)
    return valid.agg(approx_distinct(id_column).alias("approx_unique_events"))


def approx_unique_events_by(messages: DataFrame, key, name: str, id_column: str = "id") -> DataFrame:
    """Per value of ``key``: estimated distinct ids and the exact message count."""
    valid = with_id(messages, id_column).withColumn(name, key)
    return valid.groupBy(name).agg(
        approx_distinct(id_column).alias("approx_events"),
        F.count(F.lit(1)).alias("messages"),
    )
