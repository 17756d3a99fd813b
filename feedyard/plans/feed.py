"""Jobs over the raw feed lines (``feed_lines``).

Every job starts from the same classification of lines (see
:mod:`feedyard.functions.feed`), so validation rules are defined once and
valid plus rejected lines always add up to the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from feedyard.functions.feed import (
    classify_lines,
    expand_message,
    recover_lines,
    rejected_lines,
    valid_lines,
    well_formed_lines,
)
from feedyard.operators.duplicates import redelivered
from feedyard.operators.labels import CATEGORY_LABELS, STATUS_LABELS, labelled
from feedyard.operators.sampling import split_sides
from feedyard.operators.staging import stage_parsed_lines
from feedyard.plans.dashboard import DEFAULT_AS_OF, dashboard, dashboard_sql, read_snapshot
from feedyard.plans.sql_text import json_long, json_text
from feedyard.schema import MESSAGE_TYPE
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder
from feedyard.sources.sinks import append_new, write_dated
from feedyard.sources.tables import read_table

SPLIT_SEED = 123


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed lines under ``root``."""
    return read_table(spark, root, "feed_lines")


def classified_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines with their validation reason and parsed message."""
    return classify_lines(feed(spark, root))


def feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed lines as messages: ``line_id``, ``arrival_ts`` and the message fields."""
    return expand_message(valid_lines(classified_feed(spark, root)), "line_id", "arrival_ts")


def parse_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its parsed fields; ``bad`` marks blank and malformed lines."""
    m = F.col("message")
    return classified_feed(spark, root).select(
        "line_id",
        m.isNull().alias("bad"),
        m["id"].alias("id"),
        m["name"].alias("name"),
        m["description"].alias("description"),
        m["duration"].alias("duration"),
        m["mtime"].alias("mtime"),
        m["status"].alias("status"),
        m["group"]["id"].alias("group_id"),
        m["group"]["category"]["name"].alias("category_name"),
        m["venue"]["name"].alias("venue_name"),
    )


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are well-formed messages with an id: ``line_id`` and ``id``."""
    return valid_lines(classified_feed(spark, root)).select("line_id", F.col("message.id").alias("id"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with the reason, the line as received and its arrival time."""
    return rejected_lines(classified).select("line_id", "reason", "value", "arrival_ts")


def quarantine_feed_lines(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append rejected lines to the quarantine table and return the table.

    Lines already in it are not added again; without ``table`` a fresh one is
    made, which then holds exactly this run's rejected lines.
    """
    return append_new(quarantine(classified_feed(spark, root)), table or fresh_dir(spark, "quarantine"), "line_id")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of rejected feed lines per reason."""
    return rejected_lines(classified_feed(spark, root)).groupBy("reason").count()


def recover_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Events of malformed lines whose only fault is that fields hold values of another type."""
    return recover_lines(classified_feed(spark, root))


def utc_hour_start(ts: str) -> F.Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hourly_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Lines, valid messages and rejected lines per UTC arrival hour."""
    classified = classified_feed(spark, root)
    valid = F.col("reason").isNull().cast("bigint")
    hourly = classified.groupBy(utc_hour_start("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(valid).alias("valid")
    )
    return hourly.withColumn("rejected", F.col("lines") - F.col("valid"))


def hourly_top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per UTC arrival hour: the ``k`` categories with the most valid feed messages.

    Counts per (hour, category) are combined map-side; the per-hour cut is a
    row-number filter that Spark applies as a group limit before the shuffle
    by hour, so at most ``k`` rows per hour and map task move.
    """
    messages = feed_messages(spark, root).select(
        utc_hour_start("arrival_ts").alias("hour_start"), F.col("group.category.name").alias("category_name")
    )
    counts = messages.groupBy("hour_start", "category_name").count()
    order = Window.partitionBy("hour_start").orderBy(F.col("count").desc(), F.col("category_name").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("hour_start", F.col("rank").cast("int"), "category_name", "count")


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines whose exact text arrived more than once."""
    return redelivered(feed(spark, root))


def status_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines (with or without id) labelled by status: upcoming 0, suggested 1."""
    parsed = well_formed_lines(classified_feed(spark, root))
    rows = parsed.select(
        "line_id",
        F.col("message.id").alias("id"),
        F.col("message.description").alias("description"),
        F.col("message.status").alias("status_text"),
    )
    return labelled(rows, F.col("status_text"), STATUS_LABELS, "status")


def status_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Parsed feed descriptions labelled upcoming (0) or suggested (1)."""
    return status_labelled(spark, root).select("line_id", "description", "status")


def category_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines labelled by group category: outdoors/adventure 0, tech 1."""
    parsed = well_formed_lines(classified_feed(spark, root))
    rows = parsed.select(
        "line_id",
        F.col("message.id").alias("id"),
        F.col("message.description").alias("description"),
        F.col("message.group.category.name").alias("category_name"),
    )
    return labelled(rows, F.col("category_name"), CATEGORY_LABELS, "label")


def category_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Parsed feed descriptions labelled outdoors/adventure (0) or tech (1)."""
    return category_labelled(spark, root).select("line_id", "description", "label")


def status_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per status label, largest first."""
    counts = status_training_set(spark, root).groupBy("status").count()
    return counts.orderBy(F.col("count").desc(), F.col("status").asc())


def event_or_line_key() -> F.Column:
    """Split key: the event id, or the line id for lines without one."""
    return F.when(F.col("id").isNotNull(), F.concat(F.lit("e:"), F.col("id"))).otherwise(
        F.concat(F.lit("l:"), F.col("line_id").cast("string"))
    )


def split_70_30(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Status training rows on a reproducible 70/30 train/test side by event id."""
    rows = status_labelled(spark, root)
    return split_sides(rows, event_or_line_key(), 0.3, seed).select("line_id", "side")


def feed_dashboard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """End to end over the live feed: validate, quarantine, and snapshot the dashboard.

    Lines are parsed once into a staging table (valid messages and rejected
    lines); the quarantine and the dashboard read it as Parquet, and the
    dated snapshot is written under ``<out>/snapshots``.
    """
    out = out or fresh_dir(spark, "feed-dashboard")
    staged, folder = stage_parsed_lines(feed(spark, root))
    append_new(quarantine(staged.where(F.col("part") == "rejected")), f"{out}/quarantine", "line_id")
    messages = staged.where(F.col("part") == "valid").select("message.*")
    write_dated(dashboard(messages, as_of), f"{out}/snapshots", "as_of")
    remove_working_folder(spark, folder)
    return read_snapshot(spark, f"{out}/snapshots", as_of)


# Expected results as SQL for DuckDB; the line rules written with its JSON functions.


def _json_checks(struct: StructType, prefix: str = "$") -> list[str]:
    checks = []
    for field in struct.fields:
        path = f"{prefix}.{field.name}"
        kind = field.dataType
        if isinstance(kind, StructType):
            allowed = "'OBJECT', 'NULL'"
            checks.extend(_json_checks(kind, path))
        elif isinstance(kind, StringType):
            allowed = "'VARCHAR', 'NULL'"
        elif isinstance(kind, LongType):
            allowed = "'BIGINT', 'UBIGINT', 'NULL'"
        elif isinstance(kind, DoubleType):
            allowed = "'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'"
        else:
            raise TypeError(kind)
        checks.append(f"coalesce(json_type(j, '{path}') IN ({allowed}), true)")
    return checks


CLASSIFIED_FEED_SQL = f"""
WITH parsed AS (
  SELECT *, value IS NULL OR regexp_full_match(value, '[ \\t\\n\\v\\f\\r]*') AS is_blank,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM feed_lines)
SELECT *, CASE
    WHEN is_blank THEN 'blank'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR NOT ({' AND '.join(_json_checks(MESSAGE_TYPE))}) THEN 'malformed'
    WHEN coalesce(json_type(j, '$.id'), 'NULL') = 'NULL' THEN 'missing_id'
  END AS reason
FROM parsed
"""


PARSE_FEED_LINES_SQL = f"""
WITH c AS ({CLASSIFIED_FEED_SQL}), g AS (SELECT *, reason IS NOT NULL AND reason <> 'missing_id' AS bad FROM c)
SELECT line_id, bad,
  CASE WHEN NOT bad THEN {json_text('id')} END AS id,
  CASE WHEN NOT bad THEN {json_text('name')} END AS name,
  CASE WHEN NOT bad THEN {json_text('description')} END AS description,
  CASE WHEN NOT bad THEN {json_long('duration')} END AS duration,
  CASE WHEN NOT bad THEN {json_long('mtime')} END AS mtime,
  CASE WHEN NOT bad THEN {json_text('status')} END AS status,
  CASE WHEN NOT bad THEN {json_long('group.id')} END AS group_id,
  CASE WHEN NOT bad THEN {json_text('group.category.name')} END AS category_name,
  CASE WHEN NOT bad THEN {json_text('venue.name')} END AS venue_name
FROM g
"""

VALID_MESSAGES_SQL = f"SELECT line_id, {json_text('id')} AS id FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL"

QUARANTINE_FEED_LINES_SQL = (
    f"SELECT line_id, reason, value, arrival_ts FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NOT NULL"
)

QUARANTINE_SUMMARY_SQL = (
    f"SELECT reason, count(*) AS count FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NOT NULL GROUP BY reason"
)

HOURLY_MESSAGE_VOLUME_SQL = f"""
SELECT to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour_start,
       count(*) AS lines,
       CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS valid,
       CAST(count(*) - sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rejected
FROM ({CLASSIFIED_FEED_SQL})
GROUP BY 1
"""

HOURLY_TOP_CATEGORIES_SQL = f"""
WITH m AS (SELECT to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour_start,
                  {json_text('group.category.name')} AS category_name
           FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL),
c AS (SELECT hour_start, category_name, count(*) AS count FROM m GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, category_name ASC NULLS LAST)
                AS INTEGER) AS rank FROM c)
SELECT hour_start, rank, category_name, count FROM r WHERE rank <= 10
"""

REDELIVERED_LINES_SQL = """
SELECT min(line_id) AS first_line_id, count(*) AS copies, min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival
FROM feed_lines GROUP BY value HAVING count(*) >= 2
"""

_WELL_FORMED = f"SELECT * FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL OR reason = 'missing_id'"

STATUS_TRAINING_SET_SQL = f"""
SELECT line_id, {json_text('description')} AS description,
       CAST(CASE {json_text('status')} WHEN 'upcoming' THEN 0 WHEN 'suggested' THEN 1 END AS BIGINT) AS status
FROM ({_WELL_FORMED}) WHERE {json_text('status')} IN ('upcoming', 'suggested')
"""

CATEGORY_TRAINING_SET_SQL = f"""
SELECT line_id, {json_text('description')} AS description,
       CAST(CASE {json_text('group.category.name')} WHEN 'outdoors/adventure' THEN 0 WHEN 'tech' THEN 1 END AS BIGINT)
         AS label
FROM ({_WELL_FORMED}) WHERE {json_text('group.category.name')} IN ('outdoors/adventure', 'tech')
"""

STATUS_LABEL_COUNTS_SQL = f"SELECT status, count(*) AS count FROM ({STATUS_TRAINING_SET_SQL}) GROUP BY status"

SPLIT_70_30_SQL = f"""
SELECT line_id,
  CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CASE WHEN {json_text('id')} IS NOT NULL
         THEN 'e:' || {json_text('id')} ELSE 'l:' || CAST(line_id AS VARCHAR) END), 1, 8)) AS BIGINT) % 10000 < 3000
       THEN 'test' ELSE 'train' END AS side
FROM ({_WELL_FORMED}) WHERE {json_text('status')} IN ('upcoming', 'suggested')
"""

FEED_MESSAGES_SQL = f"""
SELECT line_id, {json_text('id')} AS id, {json_text('name')} AS name,
  {{'name': {json_text('group.name')}, 'city': {json_text('group.city')}, 'country': {json_text('group.country')},
   'category': {{'name': {json_text('group.category.name')}}}}} AS "group",
  {{'name': {json_text('venue.name')}, 'city': {json_text('venue.city')}, 'country': {json_text('venue.country')}}} AS venue
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL
"""

FEED_DASHBOARD_SQL = dashboard_sql(f"({FEED_MESSAGES_SQL})", DEFAULT_AS_OF)
