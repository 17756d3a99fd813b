"""Rankings: the most frequent values of a column.

Values are compared exactly (no trimming or case folding) and NULL is a value
of its own.  Ties are broken by the value in code-point order (Spark compares
strings by their UTF-8 bytes, which is the same order) with NULL last, so a
ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, column: str | Column, name: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``column`` as ``(name, count)``.

    Counting is a partial-then-final aggregation, so a hot value (or the
    NULL group) is summed map-side before the shuffle; the cut to ``k`` rows
    is a top-k, not a full sort.
    """
    counts = df.select((F.col(column) if isinstance(column, str) else column).alias(name)).groupBy(name).count()
    return rank_counts(counts, name, k)


def rank_counts(counts: DataFrame, name: str, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``(name, count)`` with the largest counts, ties by value, NULL last."""
    return counts.orderBy(F.col("count").desc(), F.col(name).asc_nulls_last()).limit(k)


def top_k_per_metric(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Rank ``(metric, value)`` rows per metric; keep ranks 1..k.

    The rank filter becomes a per-partition group limit before the window's
    shuffle, so only k rows per metric and partition move.
    """
    counts = pairs.groupBy("metric", "value").count()
    order = Window.partitionBy("metric").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("metric", F.col("rank").cast("int"), "value", "count")
