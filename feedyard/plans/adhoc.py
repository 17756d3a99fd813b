"""Ad hoc SQL over the message tables.

``publish_views`` writes the tables analysts query: the message-grain
tables (``events``, ``categories``, ``groups``, ``venues``) over archive and
live feed, and the current tables (``current_events``, ``current_groups``,
``current_categories``, ``current_venues``).  The feed is parsed once into a
written table of versions, and every published table is a column-pruned read
of it.  ``run_sql`` registers published tables as temporary views in a
session of their own, so their names cannot clash with the caller's views,
and answers any statement through Catalyst: filters reach the Parquet scans,
and joins between current tables use keys unique on one side, with broadcast
chosen by Spark from measured sizes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from feedyard.operators.flatten import message_tables
from feedyard.session import fresh_dir
from feedyard.plans.current import (
    CURRENT_CATEGORIES_SQL,
    CURRENT_EVENTS_SQL,
    CURRENT_GROUPS_SQL,
    EVENT_PAYLOAD,
    all_versions,
    current_categories_of,
    current_events_of,
    current_groups_of,
    current_venues_of,
)

from feedyard.sources.files import exists, remove_working_folder

# Settings carried into the analysts' session so results read the same.
CARRIED_SETTINGS = ["spark.sql.session.timeZone", "spark.sql.shuffle.partitions", "spark.sql.ansi.enabled"]


def analyst_session(spark: SparkSession) -> SparkSession:
    """A new session on the same cluster, carrying the caller's result-shaping settings."""
    session = spark.newSession()
    for key in CARRIED_SETTINGS:
        value = spark.conf.get(key, None)
        if value is not None:
            session.conf.set(key, value)
    return session


VIEW_NAMES = [
    "events",
    "categories",
    "groups",
    "venues",
    "current_events",
    "current_groups",
    "current_categories",
    "current_venues",
]


def message_views(versions: DataFrame) -> dict[str, DataFrame]:
    """Message-grain and current tables derived from message versions."""
    views = message_tables(versions)
    views["current_events"] = current_events_of(versions).select("event_id", *EVENT_PAYLOAD)
    views["current_groups"] = current_groups_of(versions)
    views["current_categories"] = current_categories_of(versions)
    views["current_venues"] = current_venues_of(versions)
    return views


def publish_views(spark: SparkSession, root: str, out: str, names: list[str] = VIEW_NAMES) -> None:
    """Write the queryable tables ``names`` under ``out`` from archive and feed under ``root``."""
    folder = fresh_dir(spark, "versions")
    all_versions(spark, root).write.parquet(folder)
    for name, df in message_views(spark.read.parquet(folder)).items():
        if name in names:
            df.write.mode("overwrite").parquet(f"{out}/{name}")
    remove_working_folder(spark, folder)


def run_sql(spark: SparkSession, published: str, sql: str) -> DataFrame:
    """Answer one SQL statement over the tables published under ``published``."""
    session = analyst_session(spark)
    for name in VIEW_NAMES:
        if not exists(spark, f"{published}/{name}"):
            continue
        session.read.parquet(f"{published}/{name}").createOrReplaceTempView(name)
    return session.sql(sql)


# A typical analyst question: upcoming events and their RSVPs per category and country.
UPCOMING_BY_CATEGORY_AND_COUNTRY = """
SELECT c.category_name, g.group_country, count(*) AS events, sum(e.yes_rsvp_count) AS rsvps
FROM current_events e
JOIN current_groups g ON e.group_id = g.group_id
LEFT JOIN current_categories c ON g.category_id = c.category_id
WHERE e.status = 'upcoming'
GROUP BY c.category_name, g.group_country
"""


def adhoc_sql(
    spark: SparkSession, root: str, sql: str = UPCOMING_BY_CATEGORY_AND_COUNTRY, published: str | None = None
) -> DataFrame:
    """Answer ``sql`` from the tables published at ``published``, or else from those it names, published first."""
    if published is None:
        published = fresh_dir(spark, "published")
        publish_views(spark, root, published, [n for n in VIEW_NAMES if re.search(rf"(?i)\b{n}\b", sql)])
    return run_sql(spark, published, sql)


# The example question's expected result as SQL for DuckDB.
ADHOC_SQL_SQL = f"""
WITH current_events AS ({CURRENT_EVENTS_SQL}), current_groups AS ({CURRENT_GROUPS_SQL}),
current_categories AS ({CURRENT_CATEGORIES_SQL})
{UPCOMING_BY_CATEGORY_AND_COUNTRY}
"""
