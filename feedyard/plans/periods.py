"""Dashboard figures for any period, from stored hourly summaries.

Each arrival hour is summed up once: per category, its messages and a sketch of its event ids.  Sketches
merge, so days, weeks and months are answered from the summaries without reading messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.totals import SKETCH_LG_ENTRIES
from feedyard.plans.current import ALL_VERSIONS_SQL, all_versions
from feedyard.session import fresh_dir
from feedyard.sources.sinks import append_new


def summed_hours(messages: DataFrame) -> DataFrame:
    """Per UTC arrival hour (hours since 1970) and category: ``messages`` and a sketch of their ``ids``.

    The sketch skips empty texts, so every id gets the same first character.
    """
    hour = F.floor(F.unix_seconds("arrival_ts") / 3600).alias("hour")
    rows = messages.select(hour, F.col("group.category.name").alias("category_name"), F.concat(F.lit("#"), "id").alias("id"))
    return rows.groupBy("hour", "category_name").agg(
        F.count(F.lit(1)).alias("messages"), F.theta_sketch_agg("id", SKETCH_LG_ENTRIES).alias("ids")
    )


def add_hours(messages: DataFrame, store: str) -> DataFrame:
    """Add the summaries of hours that ``store`` lacks and return all; stored hours stay as they are.

    Pass whole hours: what arrives later for a stored hour is not counted.
    """
    return append_new(summed_hours(messages), store, "hour")


def periods_of(hours: DataFrame) -> DataFrame:
    """Figures per day, week (from Monday) and month of stored hourly summaries."""
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    starts = {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    by_category = (
        hours.select("*", F.inline(periods)).groupBy("period", "period_start", "category_name")
        .agg(F.sum("messages").alias("messages"), F.theta_union_agg("ids", SKETCH_LG_ENTRIES).alias("ids"))
    )
    rank = F.struct((-F.col("messages")).alias("least"), F.col("category_name").isNull().alias("unnamed"), "category_name")
    return by_category.groupBy("period", "period_start").agg(
        F.sum("messages").alias("total_events"),
        F.theta_sketch_estimate(F.theta_union_agg("ids", SKETCH_LG_ENTRIES)).alias("unique_events"),
        F.min(rank)["category_name"].alias("top_category"),
    )


def period_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Messages, different events (within about 1 %) and the top category of each day, week and month.

    New hours of archive and feed are added to the summaries in ``store`` first.
    """
    return periods_of(add_hours(all_versions(spark, root), store or fresh_dir(spark, "hourly-summaries")))


# Different events are exact here: the sketch is, up to 16,384 ids.
PERIOD_REPORT_SQL = f"""
WITH v AS (SELECT id, category_name, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ({ALL_VERSIONS_SQL})),
p AS (SELECT 'day' AS period, day AS period_start, * FROM v
      UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), * FROM v
      UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM v),
top AS (SELECT period, period_start, category_name,
               row_number() OVER (PARTITION BY period, period_start ORDER BY count(*) DESC, category_name NULLS LAST) AS rn
        FROM p GROUP BY 1, 2, 3)
SELECT p.period, p.period_start, count(*) AS total_events, count(DISTINCT id) AS unique_events, any_value(top.category_name) AS top_category
FROM p JOIN top ON p.period = top.period AND p.period_start = top.period_start AND rn = 1 GROUP BY 1, 2
"""
