"""Table profiles and frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: name, type, non-NULL count and row count.

    All counts come from one aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"c{i}").alias("non_null"),
                F.lit(i).alias("position"),
            )
            for i, f in enumerate(fields)
        ]
    )
    exploded = counts.select(F.inline(rows), "n_rows")
    return exploded.orderBy("position").select("column", "dtype", "non_null", "n_rows")


def class_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value of ``column``, largest first."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(F.col("count").desc(), F.col(column).asc())
