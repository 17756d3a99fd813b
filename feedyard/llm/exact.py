"""Exact duplicates: group by a 128-bit content hash, compare the bytes inside each group, keep one row.

Two texts are copies when they are identical after lower-casing A-Z.  Grouping by hash and text lets
copies meet map-side, so a text that fills a third of the table costs one row per map task, and texts
that only share a hash stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.columns import ascii_lower, join_group_facts, with_row_keys
from feedyard.session import fresh_dir
from feedyard.sources.tables import read_table


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` added.

    ``keep`` says which id of a group of copies stays: the ``smallest`` or the ``largest``.  A null text
    counts as empty, and empty texts are copies of each other.  A null id loses against any other; of
    rows that repeat the kept id as well as the text, one is kept.  Columns of ``docs`` named like an added
    one, or ``_row``, are replaced; ``drop_copies`` keeps them.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = ascii_lower(F.col(text_col))
    docs = with_row_keys(docs, id_col, keep)
    groups = (
        docs.select(F.col(id_col).alias("id"), "_row", text.alias("text"))
        .groupBy(F.unhex(F.md5("text")).alias("_digest"), "text")
        .agg(pick("id").alias("keep_id"), pick("_row").alias("_kept_row"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("_digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "_kept_row", "group_size")
    )
    path = fresh_dir(docs.sparkSession, "copies")
    groups.write.parquet(path)
    rows = docs.withColumn("_text", text).drop(*[c for c in added if c not in (id_col, text_col)])
    rows = rows.withColumns({"_digest": F.unhex(F.md5("_text")), "text_sha256": F.sha2("_text", 256)}).drop("_text")
    found = join_group_facts(
        rows, docs.sparkSession.read.schema(groups.schema).parquet(path), ["_digest", "text_sha256"], "group_size", "_row"
    )
    single = F.col("group_size").isNull()
    return found.withColumns(
        {
            "keep_id": F.when(single, F.col(id_col)).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1).cast("bigint")),
        }
    ).withColumn("kept", F.coalesce("_kept_row", "_row") == F.col("_row")).drop("_digest", "_row", "_kept_row")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` without the copies that ``with_copies`` drops, in the same columns."""
    # Numbered names, so that no column is taken for one of the added ones.
    names = {column: f"column{k}" for k, column in enumerate(docs.columns)}
    found = with_copies(docs.toDF(*names.values()), names[id_col], names[text_col], keep)
    return found.where("kept").select(*names.values()).toDF(*docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document its group of identical texts; the one with the largest id stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_copies(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
