"""Detection of lines delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redelivered(lines: DataFrame, value: str = "value", seq: str = "line_id", arrival: str = "arrival_ts") -> DataFrame:
    """One row per byte-exact value seen on two or more lines.

    Lines are told apart by the SHA-256 of their value, so the one shuffle
    moves 32 bytes per distinct line instead of its text, and a value repeated
    on a third of all lines is collapsed before it.
    """
    grouped = lines.groupBy(F.unhex(F.sha2(F.col(value), 256)).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(seq).alias("first_line_id"),
        F.min(arrival).alias("first_arrival"),
        F.max(arrival).alias("last_arrival"),
    )
    return grouped.where(F.col("copies") >= 2).select("first_line_id", "copies", "first_arrival", "last_arrival")
