"""Normalized current tables: one row per event, group, category and venue.

Archive messages and valid live-feed lines are merged as versions of the same
entities; the latest version wins (see :mod:`feedyard.operators.latest`).
Late old versions therefore never overwrite newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.latest import ARCHIVE, FEED, latest, merge_latest, version
from feedyard.operators.totals import with_id
from feedyard.plans.feed import CLASSIFIED_FEED_SQL, feed_messages, utc_hour_start
from feedyard.plans.sql_text import json_double, json_long, json_text
from feedyard.schema import MESSAGE_FIELDS
from feedyard.session import fresh_dir
from feedyard.sources.files import folder_numbers
from feedyard.sources.tables import read_table

# Columns of the current-events table: (output, path in the message).
EVENT_PAYLOAD = {
    "event_name": "name",
    "description": "description",
    "duration": "duration",
    "event_url": "event_url",
    "group_id": "group.id",
    "mtime": "mtime",
    "paid_event": "payment_required",
    "status": "status",
    "time": "time",
    "utc_offset": "utc_offset",
    "venue_name": "venue.name",
    "yes_rsvp_count": "yes_rsvp_count",
}

GROUP_PAYLOAD = {
    "group_name": "group.name",
    "group_city": "group.city",
    "group_country": "group.country",
    "group_state": "group.state",
    "group_lat": "group.group_lat",
    "group_lon": "group.group_lon",
    "category_id": "group.category.id",
}

CATEGORY_PAYLOAD = {"category_name": "group.category.name", "category_shortname": "group.category.shortname"}

VENUE_FIELDS = {
    "venue_name": "venue.name",
    "venue_add1": "venue.address_1",
    "venue_add2": "venue.address_2",
    "venue_city": "venue.city",
    "venue_country": "venue.country",
    "venue_state": "venue.state",
    "venue_phone": "venue.phone",
    "venue_lat": "venue.lat",
    "venue_lon": "venue.lon",
}


def archive_versions(spark: SparkSession, root: str) -> DataFrame:
    """Archive messages with an id, as versions."""
    messages = with_id(read_table(spark, root, "event_messages"))
    return messages.select(*MESSAGE_FIELDS, "arrival_ts", version(ARCHIVE, "msg_id"))


def feed_versions(messages: DataFrame) -> DataFrame:
    """Valid feed messages (with ``line_id`` and ``arrival_ts``) as versions."""
    return messages.select(*MESSAGE_FIELDS, "arrival_ts", version(FEED, "line_id"))


def all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Archive messages and valid feed lines as versions of the same entities."""
    return archive_versions(spark, root).unionByName(feed_versions(feed_messages(spark, root)))


def event_rows(versions: DataFrame) -> DataFrame:
    """Versions projected to current-events columns, keyed by ``event_id``."""
    return versions.select(
        F.col("id").alias("event_id"), *[F.col(p).alias(n) for n, p in EVENT_PAYLOAD.items()], "_version"
    )


def current_events_of(versions: DataFrame) -> DataFrame:
    """Latest version per event id, keeping the version order for later merges."""
    return latest(event_rows(versions), "event_id", list(EVENT_PAYLOAD))


def upsert_events(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge message versions into current-event rows (both keep ``_version``)."""
    return merge_latest(current, event_rows(versions), "event_id", list(EVENT_PAYLOAD))


def current_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per event, the latest version of archive and live feed; an upsert into the table at ``out``.

    Events that the table holds already are replaced only by newer versions, and those that the new input
    lacks stay.  Each run writes a generation of its own, ``<out>/generation=N``, so that readers of the last
    one are not disturbed and a run that fails leaves it in place.
    """
    target = out or fresh_dir(spark, "current-events")
    last = max(folder_numbers(spark, target, "generation"), default=-1)
    versions = all_versions(spark, root)
    if last < 0:
        current = current_events_of(versions)
    else:
        current = upsert_events(spark.read.parquet(f"{target}/generation={last}"), versions)
    current.write.mode("overwrite").parquet(f"{target}/generation={last + 1}")
    return spark.read.parquet(f"{target}/generation={last + 1}").select("event_id", *EVENT_PAYLOAD)


def current_groups_of(versions: DataFrame) -> DataFrame:
    """Latest attributes per group id."""
    rows = versions.select(
        F.col("group.id").alias("group_id"), *[F.col(p).alias(n) for n, p in GROUP_PAYLOAD.items()], "_version"
    )
    return latest(rows, "group_id", list(GROUP_PAYLOAD)).select("group_id", *GROUP_PAYLOAD)


def current_groups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per group id from its latest message; written as a table."""
    return _written(spark, current_groups_of(all_versions(spark, root)), out, "current-groups")


def current_categories_of(versions: DataFrame) -> DataFrame:
    """Latest name and short name per category id."""
    rows = versions.select(
        F.col("group.category.id").alias("category_id"),
        *[F.col(p).alias(n) for n, p in CATEGORY_PAYLOAD.items()],
        "_version",
    )
    return latest(rows, "category_id", list(CATEGORY_PAYLOAD)).select("category_id", *CATEGORY_PAYLOAD)


def current_categories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per category id with its latest name and short name; written as a table."""
    return _written(spark, current_categories_of(all_versions(spark, root)), out, "current-categories")


def venue_key(*columns: str) -> F.Column:
    """Stable text key of a venue from all its fields (venues carry no id).

    The JSON form names every non-NULL field, so different combinations give
    different text; ``+ 0.0`` folds -0.0 into 0.0 so equal numbers agree.
    """
    parts = [F.col(c) + F.lit(0.0) if c in ("venue_lat", "venue_lon") else F.col(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*[p.alias(c) for p, c in zip(parts, columns)])), 256)


def has_venue_field() -> F.Column:
    """Whether any of the nine venue fields has a value."""
    return F.coalesce(*[F.col(c).cast("string") for c in VENUE_FIELDS]).isNotNull()


def current_venues_of(versions: DataFrame) -> DataFrame:
    """Distinct venues (all nine fields compared, NULL equal to NULL) with their key.

    The distinct is an aggregation, so a venue named in a third of all
    messages is collapsed map-side before the shuffle.
    """
    fields = list(VENUE_FIELDS)
    rows = versions.select(*[F.col(p).alias(n) for n, p in VENUE_FIELDS.items()])
    distinct = rows.where(has_venue_field()).distinct()
    return distinct.select(venue_key(*fields).alias("venue_key"), *fields)


def current_venues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per distinct combination of the nine venue fields; written as a table."""
    return _written(spark, current_venues_of(all_versions(spark, root)), out, "current-venues")


def _written(spark: SparkSession, table: DataFrame, out: str | None, name: str) -> DataFrame:
    target = out or fresh_dir(spark, name)
    table.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Expected results as SQL for DuckDB.

_FEED_FIELDS = f"""
  {json_text('id')} AS id, {json_text('name')} AS name, {json_text('description')} AS description,
  {json_long('duration')} AS duration, {json_text('event_url')} AS event_url, {json_long('mtime')} AS mtime,
  {json_text('payment_required')} AS payment_required, {json_text('status')} AS status, {json_long('time')} AS time,
  {json_long('utc_offset')} AS utc_offset, {json_long('yes_rsvp_count')} AS yes_rsvp_count,
  {json_long('group.id')} AS group_id, {json_text('group.name')} AS group_name, {json_text('group.city')} AS group_city,
  {json_text('group.country')} AS group_country, {json_text('group.state')} AS group_state,
  {json_double('group.group_lat')} AS group_lat, {json_double('group.group_lon')} AS group_lon,
  {json_long('group.category.id')} AS category_id, {json_text('group.category.name')} AS category_name,
  {json_text('group.category.shortname')} AS category_shortname,
  {json_text('venue.name')} AS venue_name, {json_text('venue.address_1')} AS venue_add1,
  {json_text('venue.address_2')} AS venue_add2, {json_text('venue.city')} AS venue_city,
  {json_text('venue.country')} AS venue_country, {json_text('venue.state')} AS venue_state,
  {json_text('venue.phone')} AS venue_phone, {json_double('venue.lat')} AS venue_lat, {json_double('venue.lon')} AS venue_lon,
  json_type(j, '$.venue') = 'OBJECT' AS has_venue
"""

ALL_VERSIONS_SQL = f"""
SELECT id, name, description, duration, event_url, mtime, payment_required, status, time, utc_offset,
  yes_rsvp_count, "group".id AS group_id, "group".name AS group_name, "group".city AS group_city,
  "group".country AS group_country, "group".state AS group_state, "group".group_lat AS group_lat,
  "group".group_lon AS group_lon, "group".category.id AS category_id, "group".category.name AS category_name,
  "group".category.shortname AS category_shortname, venue.name AS venue_name, venue.address_1 AS venue_add1,
  venue.address_2 AS venue_add2, venue.city AS venue_city, venue.country AS venue_country,
  venue.state AS venue_state, venue.phone AS venue_phone, venue.lat AS venue_lat, venue.lon AS venue_lon,
  venue IS NOT NULL AS has_venue, arrival_ts, 0 AS source, msg_id AS seq
FROM event_messages WHERE id IS NOT NULL
UNION ALL
SELECT {_FEED_FIELDS}, arrival_ts, 1 AS source, line_id AS seq
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL
"""

WINNER_ORDER = "ORDER BY mtime IS NULL, mtime DESC, arrival_ts DESC, source DESC, seq DESC"

CURRENT_EVENTS_SQL = f"""
WITH v AS ({ALL_VERSIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id {WINNER_ORDER}) AS rn FROM v)
SELECT id AS event_id, name AS event_name, description, duration, event_url, group_id, mtime,
       payment_required AS paid_event, status, time, utc_offset, venue_name, yes_rsvp_count
FROM r WHERE rn = 1
"""

CURRENT_GROUPS_SQL = f"""
WITH v AS ({ALL_VERSIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id {WINNER_ORDER}) AS rn FROM v WHERE group_id IS NOT NULL)
SELECT group_id, group_name, group_city, group_country, group_state, group_lat, group_lon, category_id
FROM r WHERE rn = 1
"""

CURRENT_CATEGORIES_SQL = f"""
WITH v AS ({ALL_VERSIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id {WINNER_ORDER}) AS rn FROM v
      WHERE category_id IS NOT NULL)
SELECT category_id, category_name, category_shortname FROM r WHERE rn = 1
"""

# The venue rows without their key (whose form is open), for checking the venue set.
CURRENT_VENUE_FIELDS_SQL = f"""
SELECT DISTINCT venue_name, venue_add1, venue_add2, venue_city, venue_country, venue_state, venue_phone,
       venue_lat, venue_lon
FROM ({ALL_VERSIONS_SQL})
WHERE coalesce(venue_name, venue_add1, venue_add2, venue_city, venue_country, venue_state, venue_phone) IS NOT NULL
   OR venue_lat IS NOT NULL OR venue_lon IS NOT NULL
"""


def late_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival hour: valid feed lines, those older than the archive's version, and new events.

    A late version has an id the archive knows and loses against the archive's
    latest version in the order of the upsert, which keeps the archive's row.  The archive side is one row per id (a map-side-combined max); Spark
    broadcasts it when its measured size allows and otherwise shuffles both
    sides, splitting a hot id's partition under adaptive execution.
    """
    archive_latest = archive_versions(spark, root).groupBy("id").agg(F.max("_version").alias("newest"))
    lines = feed_versions(feed_messages(spark, root)).select("id", "arrival_ts", "_version")
    joined = lines.join(archive_latest, "id", "left")
    known = F.col("newest").isNotNull()
    late = known & (F.col("_version") < F.col("newest"))
    return joined.groupBy(utc_hour_start("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.sum(late.cast("bigint")).alias("late_versions"),
        F.sum((~known).cast("bigint")).alias("new_events"),
    )


LATE_VERSIONS_SQL = f"""
WITH archive AS (SELECT id, max({{'m': coalesce(mtime, -9223372036854775808), 'a': arrival_ts}}) AS newest, true AS known
                 FROM event_messages WHERE id IS NOT NULL GROUP BY id),
feed AS (SELECT {json_text('id')} AS id, {json_long('mtime')} AS mtime, arrival_ts
         FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL)
SELECT to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour_start,
       count(*) AS valid_lines,
       CAST(sum(CASE WHEN coalesce(known, false) AND {{'m': coalesce(f.mtime, -9223372036854775808), 'a': f.arrival_ts}} < newest
                THEN 1 ELSE 0 END) AS BIGINT) AS late_versions,
       CAST(sum(CASE WHEN coalesce(known, false) THEN 0 ELSE 1 END) AS BIGINT) AS new_events
FROM feed f LEFT JOIN archive a USING (id)
GROUP BY 1
"""
