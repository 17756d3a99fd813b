"""Latest-version selection: one current row per key.

Messages are updates, so an entity's current state is the version with the
greatest ``mtime``.  A NULL ``mtime`` loses to any value; ties go to the later
``arrival_ts``, then to the live feed over the archive, then to the greater
landing sequence number.  These rules give a total order, so the winner is
unique, and merging in any grouping or order gives the same result.

Each row carries its place in that order as a ``_version`` struct, and the
winner is ``max(struct(_version, payload...))`` grouped by key: an aggregate,
so every map task keeps one candidate per key before the shuffle and a key
holding a third of all rows costs one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCHIVE = 0
FEED = 1


def version(source: int, seq: str, mtime: str = "mtime", arrival: str = "arrival_ts") -> Column:
    """The ``_version`` struct of a message from ``source`` with sequence column ``seq``."""
    return F.struct(
        F.col(mtime).isNotNull().alias("has_mtime"),
        F.col(mtime).alias("mtime"),
        F.col(arrival).alias("arrival_ts"),
        F.lit(source).alias("source"),
        F.col(seq).cast("bigint").alias("seq"),
    ).alias("_version")


def latest(rows: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: ``key``, the winner's payload and ``_version``."""
    best = F.max(F.struct("_version", *payload)).alias("_best")
    grouped = rows.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    fields = [F.col(f"_best.{c}").alias(c) for c in payload]
    return grouped.select(key, *fields, F.col("_best._version").alias("_version"))


def merge_latest(current: DataFrame, changes: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Upsert ``changes`` into ``current``; both carry ``key``, payload and ``_version``.

    Because the version order is total, merging current rows with new
    versions equals choosing over all versions at once, and re-applying the
    same changes leaves the result unchanged.
    """
    columns = [key, *payload, "_version"]
    return latest(current.select(*columns).unionByName(changes.select(*columns)), key, payload)
