"""Column expressions and joins that the corpus operators share; everything here stays in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.session import fresh_dir


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a null counts as the empty text.

    ``lower`` does exactly this on texts of ASCII characters, and far faster than ``translate``.
    """
    return F.coalesce(
        F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
            F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        ),
        F.lit(""),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_row_keys(docs: DataFrame, id_col: str, keep: str = "smallest") -> DataFrame:
    """``docs`` with ``_row``, which no two rows share; its ``smallest`` (or ``largest``) value has that id and is no null id's.

    Ids that are unique serve as they are.  Where one is null or repeats, rows are numbered, and stored so
    that they keep their numbers.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    if ids.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1 or id is null").isEmpty():
        return docs.withColumn("_row", F.col(id_col))
    loses = F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull()
    key = F.struct(loses.alias("order"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number"))
    rows, path = docs.withColumn("_row", key), fresh_dir(docs.sparkSession, "numbered-rows")
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def join_group_facts(rows: DataFrame, facts: DataFrame, keys: list[str], size: str, spread: str, hot_share: float = 0.001) -> DataFrame:
    """Left-join ``facts``, which has one row per key, to ``rows``, whatever share of the rows one key holds.

    ``size`` names the column of ``facts`` with the number of rows of a key.  Keys above ``hot_share`` of
    all counted rows number at most ``1 / hot_share``, so their facts are broadcast, and their rows are
    dealt out by column ``spread`` instead of meeting in one task.  ``facts`` is read three times: pass a
    stored table.  Key columns are never null.
    """
    values = [c for c in facts.columns if c not in keys]
    total = facts.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > total * hot_share
    hot = facts.where(is_hot).select(*keys, *[F.col(v).alias(f"_hot_{v}") for v in values])
    cold = facts.where(~is_hot).withColumn("_deal", F.lit(0).cast("bigint"))
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_deal", F.when(F.col(f"_hot_{size}").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.lit(1 << 20)) + 1)
    )
    joined = dealt.join(cold, [*keys, "_deal"], "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_hot_{v}", v).alias(v) for v in values])
