"""Reports over the versions of events: history, status drift, what each group runs, and a directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.latest import latest
from feedyard.plans.current import (
    ALL_VERSIONS_SQL,
    CURRENT_CATEGORIES_SQL,
    CURRENT_EVENTS_SQL,
    CURRENT_GROUPS_SQL,
    EVENT_PAYLOAD,
    VENUE_FIELDS,
    WINNER_ORDER,
    all_versions,
    current_categories_of,
    current_events_of,
    current_groups_of,
    event_rows,
    has_venue_field,
    venue_key,
)
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder


def history_of(versions: DataFrame) -> DataFrame:
    """Every distinct version of each event, numbered, with the time until which it was current.

    Deliveries of the same content are one version, placed by the latest of
    them; they are combined map-side, so only distinct versions are sorted.
    """
    rows = event_rows(versions).groupBy("event_id", *EVENT_PAYLOAD).agg(F.max("_version").alias("_version"))
    order = Window.partitionBy("event_id").orderBy("_version")
    return rows.select(
        "event_id",
        *EVENT_PAYLOAD,
        F.row_number().over(order).cast("bigint").alias("version"),
        F.lead("mtime").over(order).alias("current_to"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_current"),
    )


def current_events_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each event in archive and live feed, and when it was current."""
    return history_of(all_versions(spark, root))


def changes_of(history: DataFrame) -> DataFrame:
    """How often events went from one status to another, and how many events did."""
    order = Window.partitionBy("event_id").orderBy("version")
    steps = history.select(
        "event_id", "is_current", F.col("status").alias("from_status"), F.lead("status").over(order).alias("to_status")
    )
    changed = ~F.col("is_current") & ~F.col("from_status").eqNullSafe(F.col("to_status"))
    per_event = steps.where(changed).groupBy("from_status", "to_status", "event_id").count()
    return per_event.groupBy("from_status", "to_status").agg(
        F.sum("count").alias("changes"), F.count(F.lit(1)).alias("events")
    )


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status drift of events between their versions."""
    return changes_of(current_events_history(spark, root))


def activity_of(versions: DataFrame) -> DataFrame:
    """Per current group: its current events, those upcoming or cancelled, and accepted invitations."""
    is_status = lambda status: F.count_if(F.col("status") == status)
    events = current_events_of(versions).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("events"),
        is_status("upcoming").alias("upcoming"),
        is_status("cancelled").alias("cancelled"),
        F.sum(F.coalesce("yes_rsvp_count", F.lit(0))).alias("yes_rsvps"),
    )
    groups = current_groups_of(versions).select("group_id", "group_name")
    counts = ["events", "upcoming", "cancelled", "yes_rsvps"]
    return groups.join(events, "group_id", "left").fillna(0, counts).select("group_id", "group_name", *counts)


def group_activity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each organising group runs; archive and feed are parsed once."""
    return _report(spark, root, activity_of, out or fresh_dir(spark, "group-activity"))


def directory_of(versions: DataFrame) -> DataFrame:
    """Every current event with the current data of its group and category, and the venue it names itself.

    Group and category come from their own latest messages, so events of one group agree on them.
    """
    details = ["event_name", "status", "time", "group_id"]
    rows = versions.select(
        F.col("id").alias("event_id"), *[F.col(EVENT_PAYLOAD[c]).alias(c) for c in details], "venue", "_version"
    )
    events = latest(rows, "event_id", [*details, "venue"]).select(
        "event_id", *details, *[F.col(path).alias(name) for name, path in VENUE_FIELDS.items()]
    )
    categories = current_categories_of(versions).select("category_id", "category_name")
    groups = current_groups_of(versions).join(categories, "category_id", "left")
    groups = groups.select("group_id", "group_name", "group_city", "group_country", "category_name")
    return events.join(groups, "group_id", "left").select(
        "event_id",
        *details,
        "group_name",
        "group_city",
        "group_country",
        "category_name",
        F.when(has_venue_field(), venue_key(*VENUE_FIELDS)).alias("venue_key"),
        "venue_name",
        "venue_city",
        "venue_country",
    )


def event_directory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current events with their group, category and venue; archive and feed are parsed once."""
    return _report(spark, root, directory_of, out or fresh_dir(spark, "event-directory"))


def successors_of(events: DataFrame, days: int = 30) -> DataFrame:
    """Each cancelled event with the upcoming one that takes its place: the next of its name in its group.

    One sort per group and name finds the successor: going back in time, the earliest later event is a running
    minimum.
    """
    slot = F.when(F.col("status") == "upcoming", F.struct("time", "event_id"))
    later = Window.partitionBy("group_id", "event_name").orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, -1)
    known = F.col("group_id").isNotNull() & F.col("event_name").isNotNull() & F.col("time").isNotNull()
    dated = events.where(known & F.col("status").isin("cancelled", "upcoming")).withColumn("next", F.min(slot).over(later))
    undated = events.where(~known).withColumn("next", F.lit(None).cast("struct<time: bigint, event_id: string>"))
    moved = F.col("next.time") - F.col("time")
    soon = moved <= days * 24 * 3_600_000
    return dated.unionByName(undated).where(F.col("status") == "cancelled").select(
        "event_id", "group_id", "event_name", "time",
        F.when(soon, F.col("next.event_id")).alias("successor_id"), F.when(soon, moved).alias("moved_by_ms"),
    )


def rescheduled_events(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Cancelled events with the upcoming event, at most ``days`` later, that takes their place."""
    events = latest(event_rows(all_versions(spark, root)), "event_id", ["group_id", "event_name", "status", "time"])
    return successors_of(events.drop("_version"), days)


def _report(spark: SparkSession, root: str, report: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Write ``report`` of all versions to ``out``; the versions are stored for its several passes."""
    folder = fresh_dir(spark, "versions")
    all_versions(spark, root).write.parquet(folder)
    report(spark.read.parquet(folder)).write.parquet(out)
    remove_working_folder(spark, folder)
    return spark.read.parquet(out)


RESCHEDULED_EVENTS_SQL = f"""
WITH e AS (SELECT event_id, group_id, event_name, status, time FROM ({CURRENT_EVENTS_SQL})),
pairs AS (SELECT c.event_id, n.event_id AS successor_id, n.time - c.time AS moved_by_ms,
                 row_number() OVER (PARTITION BY c.event_id ORDER BY n.time, n.event_id) AS rn
          FROM e c JOIN e n ON c.group_id = n.group_id AND c.event_name = n.event_name AND n.time > c.time
               AND n.time - c.time <= 2592000000
          WHERE c.status = 'cancelled' AND n.status = 'upcoming')
SELECT e.event_id, group_id, event_name, time, successor_id, moved_by_ms
FROM e LEFT JOIN pairs p ON e.event_id = p.event_id AND rn = 1 WHERE status = 'cancelled'
"""

# The directory without the venue key, whose form is open.
EVENT_DIRECTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id {WINNER_ORDER}) AS rn FROM ({ALL_VERSIONS_SQL}))
SELECT r.id AS event_id, r.name AS event_name, r.status, r.time, r.group_id, g.group_name, g.group_city, g.group_country,
       c.category_name, r.venue_name, r.venue_city, r.venue_country
FROM r LEFT JOIN ({CURRENT_GROUPS_SQL}) g ON r.group_id = g.group_id
LEFT JOIN ({CURRENT_CATEGORIES_SQL}) c ON g.category_id = c.category_id
WHERE rn = 1
"""
