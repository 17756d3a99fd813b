"""Dashboard jobs over the message archive (``event_messages``).

The dashboard shows two totals (messages and distinct events) and eight
top-ten rankings.  All of them count at message grain over messages that
carry an id: every version and every re-delivery of an event counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.ranking import top_k, top_k_per_metric
from feedyard.operators.totals import approx_unique_events_by, message_totals, with_id
from feedyard.operators.totals import approx_unique_events as approx_distinct_ids
from feedyard.plans.sql_text import struct_path
from feedyard.session import fresh_dir
from feedyard.sources.sinks import write_dated
from feedyard.sources.tables import read_table

# metric -> (output column, path in the message)
RANKINGS = {
    "top_event_names": ("event_name", "name"),
    "top_categories": ("category_name", "group.category.name"),
    "top_group_names": ("group_name", "group.name"),
    "top_group_cities": ("group_city", "group.city"),
    "top_group_countries": ("group_country", "group.country"),
    "top_venue_names": ("venue_name", "venue.name"),
    "top_venue_cities": ("venue_city", "venue.city"),
    "top_venue_countries": ("venue_country", "venue.country"),
}

DEFAULT_AS_OF = dt.date(2026, 4, 1)
DEFAULT_PERIOD_START = dt.date(2026, 2, 1)
DEFAULT_REPORT_TIME = dt.datetime(2026, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


def archive(spark: SparkSession, root: str) -> DataFrame:
    """The message archive under ``root``."""
    return read_table(spark, root, "event_messages")


def ranking(messages: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """One dashboard ranking over messages with an id."""
    name, path = RANKINGS[metric]
    return top_k(with_id(messages), path, name, k)


def top_event_names(spark: SparkSession, root: str) -> DataFrame:
    """Ten event names with the most valid archive messages."""
    return ranking(archive(spark, root), "top_event_names")


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Ten category names with the most valid archive messages."""
    return ranking(archive(spark, root), "top_categories")


def top_group_names(spark: SparkSession, root: str) -> DataFrame:
    """Ten group names with the most valid archive messages."""
    return ranking(archive(spark, root), "top_group_names")


def top_group_cities(spark: SparkSession, root: str) -> DataFrame:
    """Ten group cities with the most valid archive messages."""
    return ranking(archive(spark, root), "top_group_cities")


def top_group_countries(spark: SparkSession, root: str) -> DataFrame:
    """Ten group countries with the most valid archive messages."""
    return ranking(archive(spark, root), "top_group_countries")


def top_venue_names(spark: SparkSession, root: str) -> DataFrame:
    """Ten venue names with the most valid archive messages."""
    return ranking(archive(spark, root), "top_venue_names")


def top_venue_cities(spark: SparkSession, root: str) -> DataFrame:
    """Ten venue cities with the most valid archive messages."""
    return ranking(archive(spark, root), "top_venue_cities")


def top_venue_countries(spark: SparkSession, root: str) -> DataFrame:
    """Ten venue countries with the most valid archive messages."""
    return ranking(archive(spark, root), "top_venue_countries")


def total_messages(spark: SparkSession, root: str) -> DataFrame:
    """Number of archive messages with an id, repeats and versions included."""
    return with_id(archive(spark, root)).agg(F.count(F.lit(1)).alias("total_events"))


def unique_events(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct event ids in the archive."""
    return with_id(archive(spark, root)).agg(F.count_distinct("id").alias("unique_events"))


def approx_unique_events(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct event ids among archive messages (mergeable sketch, about 1% error)."""
    return approx_distinct_ids(archive(spark, root))


def approx_unique_events_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category name: estimated distinct events and the exact message count."""
    return approx_unique_events_by(archive(spark, root), F.col("group.category.name"), "category_name")


def dashboard(messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Both totals and all eight rankings as ``(metric, rank, value, count, as_of)``.

    The rankings share one scan: each message is unpivoted into eight
    ``(metric, value)`` pairs, counted in one aggregation and cut to ten per
    metric.  The totals read only the id column.
    """
    values = with_id(messages).select(*[F.col(path).alias(metric) for metric, (_, path) in RANKINGS.items()])
    return dated_figures(message_totals(messages), values.unpivot([], list(RANKINGS), "metric", "value"), as_of)


def dated_figures(totals: DataFrame, pairs: DataFrame, as_of: dt.date) -> DataFrame:
    """Totals and the top ten of each metric's ``(metric, value)`` rows as one dated table."""
    totals = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("total_events").alias("metric"), F.col("total_events").alias("count")),
                F.struct(F.lit("unique_events").alias("metric"), F.col("unique_events").alias("count")),
            )
        )
    )
    totals = totals.select(
        "metric", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("value"), "count"
    )
    ranks = top_k_per_metric(pairs)
    return totals.unionByName(ranks).withColumn("as_of", F.lit(as_of))


def dashboard_snapshot(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, snapshots: str | None = None
) -> DataFrame:
    """Write the dated dashboard into a snapshot table and return that date's rows."""
    target = snapshots or fresh_dir(spark, "dashboard-snapshots")
    write_dated(dashboard(archive(spark, root), as_of), target, "as_of")
    return read_snapshot(spark, target, as_of)


def read_snapshot(spark: SparkSession, path: str, as_of: dt.date) -> DataFrame:
    """The rows of one report date from a snapshot table."""
    snap = spark.read.parquet(path).where(F.col("as_of") == F.lit(as_of))
    return snap.select("metric", "rank", "value", "count", F.col("as_of").cast("date").alias("as_of"))


def report_period(
    spark: SparkSession,
    root: str,
    period_start: dt.date = DEFAULT_PERIOD_START,
    as_of: dt.datetime = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Stamp the report: period start, report date (MM/dd/yyyy, UTC), update time, messages in the period."""
    start = dt.datetime(period_start.year, period_start.month, period_start.day, tzinfo=dt.timezone.utc)
    as_of_utc = as_of.astimezone(dt.timezone.utc)
    messages = with_id(archive(spark, root)).where(
        (F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") <= F.lit(as_of_utc))
    )
    counted = messages.agg(F.count(F.lit(1)).alias("messages"))
    return counted.select(
        F.lit(period_start).alias("period_start"),
        F.lit(as_of_utc.strftime("%m/%d/%Y")).alias("report_date"),
        F.lit(as_of_utc).alias("updated_at"),
        "messages",
    )


def preview_messages(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` archive messages by landing order (a top-n, not a sort)."""
    cols = ["msg_id", "arrival_ts", "id", "name", "status", "mtime"]
    return archive(spark, root).select(*cols).orderBy("msg_id").limit(n)


# Expected results as SQL for DuckDB, with the tables registered as views by name.

_RANKING = (
    "SELECT {path} AS {name}, count(*) AS count FROM event_messages WHERE id IS NOT NULL "
    "GROUP BY 1 ORDER BY count DESC, 1 ASC NULLS LAST LIMIT 10"
)
TOP_EVENT_NAMES_SQL = _RANKING.format(path="name", name="event_name")
TOP_CATEGORIES_SQL = _RANKING.format(path='"group".category.name', name="category_name")
TOP_GROUP_NAMES_SQL = _RANKING.format(path='"group".name', name="group_name")
TOP_GROUP_CITIES_SQL = _RANKING.format(path='"group".city', name="group_city")
TOP_GROUP_COUNTRIES_SQL = _RANKING.format(path='"group".country', name="group_country")
TOP_VENUE_NAMES_SQL = _RANKING.format(path="venue.name", name="venue_name")
TOP_VENUE_CITIES_SQL = _RANKING.format(path="venue.city", name="venue_city")
TOP_VENUE_COUNTRIES_SQL = _RANKING.format(path="venue.country", name="venue_country")

TOTAL_MESSAGES_SQL = "SELECT count(*) AS total_events FROM event_messages WHERE id IS NOT NULL"
UNIQUE_EVENTS_SQL = "SELECT count(DISTINCT id) AS unique_events FROM event_messages WHERE id IS NOT NULL"

# The distinct-id sketch is exact below 16,384 distinct ids per group, so on
# tables of that size the estimates equal these exact counts.
APPROX_UNIQUE_EVENTS_SQL = (
    "SELECT count(DISTINCT id) AS approx_unique_events FROM event_messages WHERE id IS NOT NULL"
)
APPROX_UNIQUE_EVENTS_BY_CATEGORY_SQL = """
SELECT "group".category.name AS category_name, count(DISTINCT id) AS approx_events, count(*) AS messages
FROM event_messages WHERE id IS NOT NULL GROUP BY 1
"""


def dashboard_sql(source: str, as_of: dt.date) -> str:
    """DuckDB SQL of :func:`dashboard` over a relation with message columns."""
    ranked = " UNION ALL ".join(
        f"SELECT '{metric}' AS metric, {struct_path(path)} AS value FROM valid" for metric, (_, path) in RANKINGS.items()
    )
    return f"""
WITH valid AS (SELECT * FROM {source} WHERE id IS NOT NULL),
pairs AS ({ranked}),
counted AS (SELECT metric, value, count(*) AS count FROM pairs GROUP BY metric, value),
ranked AS (
  SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
         value, count FROM counted)
SELECT 'total_events' AS metric, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS value,
       count(*) AS count, DATE '{as_of.isoformat()}' AS as_of FROM valid
UNION ALL
SELECT 'unique_events', NULL, NULL, count(DISTINCT id), DATE '{as_of.isoformat()}' FROM valid
UNION ALL
SELECT metric, rank, value, count, DATE '{as_of.isoformat()}' FROM ranked WHERE rank <= 10
"""


DASHBOARD_SNAPSHOT_SQL = dashboard_sql("event_messages", DEFAULT_AS_OF)

REPORT_PERIOD_SQL = f"""
SELECT DATE '{DEFAULT_PERIOD_START.isoformat()}' AS period_start,
       '{DEFAULT_REPORT_TIME.strftime("%m/%d/%Y")}' AS report_date,
       TIMESTAMPTZ '{DEFAULT_REPORT_TIME.isoformat()}' AS updated_at,
       count(*) AS messages
FROM event_messages
WHERE id IS NOT NULL
  AND arrival_ts >= TIMESTAMPTZ '{DEFAULT_PERIOD_START.isoformat()} 00:00:00+00:00'
  AND arrival_ts <= TIMESTAMPTZ '{DEFAULT_REPORT_TIME.isoformat()}'
"""

PREVIEW_MESSAGES_SQL = (
    "SELECT msg_id, arrival_ts, id, name, status, mtime FROM event_messages ORDER BY msg_id LIMIT 20"
)
