"""Message tables: flat projections of messages, and the batch ETL that writes them.

The four tables (events, categories, groups, venues) keep message grain: one
row per valid message in each, so they always have equal row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.flatten import flat_table, message_tables
from feedyard.operators.staging import stage_parsed_lines
from feedyard.operators.totals import message_totals, with_id
from feedyard.plans.dashboard import DEFAULT_AS_OF, RANKINGS, dated_figures, read_snapshot
from feedyard.plans.feed import CLASSIFIED_FEED_SQL
from feedyard.plans.sql_text import json_double, json_long, json_text, struct_path
from feedyard.schema import MESSAGE_TABLES
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder
from feedyard.sources.raw import scan_raw_files, write_raw_files
from feedyard.sources.sinks import write_dated, write_tables
from feedyard.sources.tables import read_table, scan_message_tables


def archive_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One flat table over archive messages with an id, keyed by ``msg_id``."""
    return flat_table(with_id(read_table(spark, root, "event_messages")), table, "msg_id")


def events_table(spark: SparkSession, root: str) -> DataFrame:
    """Archive messages as the 13-column events table, keyed by ``msg_id``."""
    return archive_table(spark, root, "events")


def categories_table(spark: SparkSession, root: str) -> DataFrame:
    """Archive messages as category rows, keyed by ``msg_id``."""
    return archive_table(spark, root, "categories")


def groups_table(spark: SparkSession, root: str) -> DataFrame:
    """Archive messages as group rows, keyed by ``msg_id``."""
    return archive_table(spark, root, "groups")


def venues_table(spark: SparkSession, root: str) -> DataFrame:
    """Archive messages as venue rows, keyed by ``msg_id``."""
    return archive_table(spark, root, "venues")


def build_from_lines(
    lines: DataFrame, out: str, *keys: str, origin: tuple[str, ...] = ("line_id", "arrival_ts")
) -> dict[str, DataFrame]:
    """Batch ETL: replace the four message tables and the quarantine under ``out``.

    ``origin`` names the columns that say where a line came from; ``keys`` are those kept in each message table.
    """
    staged, folder = stage_parsed_lines(lines, origin)
    valid = staged.where(F.col("part") == "valid").select(*origin, "message.*")
    tables = message_tables(valid, *keys)
    first, *others = origin
    quarantine = staged.where(F.col("part") == "rejected").select(first, "reason", "value", *others)
    write_tables({**tables, "quarantine": quarantine}, out)
    remove_working_folder(lines.sparkSession, folder)
    return scan_message_tables(lines.sparkSession, out)


def build_message_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the batch ETL over ``feed_lines`` and return the written events table."""
    target = out or fresh_dir(spark, "message-tables")
    return build_from_lines(read_table(spark, root, "feed_lines"), target)["events"]


def load_message_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the tables, read each back with its schema and report its size."""
    target = out or fresh_dir(spark, "message-tables")
    build_from_lines(read_table(spark, root, "feed_lines"), target)
    tables = scan_message_tables(spark, target)
    sizes = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    result = sizes[0]
    for other in sizes[1:]:
        result = result.unionByName(other)
    return result


def tables_from_raw_json(
    spark: SparkSession, root: str, pattern: str | None = None, store: str | None = None, out: str | None = None
) -> DataFrame:
    """Build the four message tables from plain JSON files in hour folders; return the events, each naming its file.

    ``pattern`` says which files below ``store`` to read, such as ``landing/2026/04/*/*/*``; by default all.
    Without ``store``, the lines of the feed under ``root`` are first written there as such files.
    """
    if store is None:
        store = fresh_dir(spark, "raw-json")
        write_raw_files(read_table(spark, root, "feed_lines"), store)
    lines = scan_raw_files(spark, store, pattern)
    return build_from_lines(lines, out or fresh_dir(spark, "message-tables"), "source_file", origin=("source_file",))["events"]


# The written table that each ranking counts.
RANKED_TABLES = {
    "events": ["top_event_names"],
    "categories": ["top_categories"],
    "groups": ["top_group_names", "top_group_cities", "top_group_countries"],
    "venues": ["top_venue_names", "top_venue_cities", "top_venue_countries"],
}


def dashboard_from_tables(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    tables: str | None = None,
    snapshots: str | None = None,
) -> DataFrame:
    """The dashboard's totals and rankings from the written message tables, as a dated snapshot.

    Without ``tables`` they are first built from the feed under ``root``.
    """
    if tables is None:
        tables = fresh_dir(spark, "message-tables")
        build_from_lines(read_table(spark, root, "feed_lines"), tables)
    written = scan_message_tables(spark, tables)
    pairs = None
    for name, metrics in RANKED_TABLES.items():
        values = written[name].select(*[F.col(RANKINGS[metric][0]).alias(metric) for metric in metrics])
        values = values.unpivot([], metrics, "metric", "value")
        pairs = values if pairs is None else pairs.unionByName(values)
    snapshots = snapshots or fresh_dir(spark, "dashboard-snapshots")
    write_dated(dated_figures(message_totals(written["events"], "event_id"), pairs, as_of), snapshots, "as_of")
    return read_snapshot(spark, snapshots, as_of)


# Expected results as SQL for DuckDB.


def _archive_sql(table: str) -> str:
    cols = ", ".join(f"{struct_path(path)} AS {name}" for name, path in MESSAGE_TABLES[table])
    return f"SELECT msg_id, {cols} FROM event_messages WHERE id IS NOT NULL"


EVENTS_TABLE_SQL = _archive_sql("events")
CATEGORIES_TABLE_SQL = _archive_sql("categories")
GROUPS_TABLE_SQL = _archive_sql("groups")
VENUES_TABLE_SQL = _archive_sql("venues")

BUILD_MESSAGE_TABLES_SQL = f"""
SELECT {json_text('description')} AS description, {json_long('duration')} AS duration,
       {json_text('event_url')} AS event_url, {json_long('group.id')} AS group_id, {json_text('id')} AS event_id,
       {json_long('mtime')} AS mtime, {json_text('name')} AS event_name, {json_text('payment_required')} AS paid_event,
       {json_text('status')} AS status, {json_long('time')} AS time, {json_long('utc_offset')} AS utc_offset,
       {json_text('venue.name')} AS venue_name, {json_long('yes_rsvp_count')} AS yes_rsvp_count
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL
"""

TABLES_FROM_RAW_JSON_SQL = BUILD_MESSAGE_TABLES_SQL.replace("SELECT", "SELECT source_file,", 1)

_N_VALID = f"(SELECT count(*) FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL)"

LOAD_MESSAGE_TABLES_SQL = f"""
SELECT 'events' AS table_name, {_N_VALID} AS n_rows, 13 AS n_columns
UNION ALL SELECT 'categories', {_N_VALID}, 3
UNION ALL SELECT 'groups', {_N_VALID}, 8
UNION ALL SELECT 'venues', {_N_VALID}, 9
"""

# Flat venue rows of valid feed lines, for checking the written venues table.
FEED_VENUES_SQL = f"""
SELECT {json_text('venue.address_1')} AS venue_add1, {json_text('venue.address_2')} AS venue_add2,
       {json_text('venue.city')} AS venue_city, {json_text('venue.country')} AS venue_country,
       {json_double('venue.lat')} AS venue_lat, {json_double('venue.lon')} AS venue_lon,
       {json_text('venue.name')} AS venue_name, {json_text('venue.phone')} AS venue_phone,
       {json_text('venue.state')} AS venue_state
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL
"""
