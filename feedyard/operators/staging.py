"""Parse-once staging of raw feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.feed import classify_lines
from feedyard.session import fresh_dir


def stage_parsed_lines(lines: DataFrame, keys: tuple[str, ...] = ("line_id", "arrival_ts")) -> tuple[DataFrame, str]:
    """Parse ``lines`` once and write the result, with the columns ``keys``; return the written table and its folder.

    The staging table holds every line, partitioned by whether it is valid:
    valid lines keep the nested message, rejected ones keep the raw value and
    reason.  The four flat tables and the quarantine are then cheap column
    reads of one partition each, instead of four more parses of raw text, and
    the written table cuts the lineage back to the raw files.  The caller
    removes the folder when its own tables are written.
    """
    classified = classify_lines(lines)
    staged = classified.select(
        *keys,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), F.col("message")).alias("message"),
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("part"),
    )
    folder = fresh_dir(lines.sparkSession, "parsed-lines")
    staged.write.partitionBy("part").parquet(folder)
    # A feed without lines leaves no file to take a schema from.
    return lines.sparkSession.read.schema(staged.schema).parquet(folder), folder
