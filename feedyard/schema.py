"""Schemas of feed messages and of the tables built from them.

A feed message is one JSON object describing an event, its organising group
(with the group's category) and, when known, its venue.  Types are declared
here once; nothing downstream infers a schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CATEGORY_TYPE = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("shortname", StringType()),
    ]
)

GROUP_TYPE = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("state", StringType()),
        StructField("group_lat", DoubleType()),
        StructField("group_lon", DoubleType()),
        StructField("category", CATEGORY_TYPE),
    ]
)

VENUE_TYPE = StructType(
    [
        StructField("name", StringType()),
        StructField("address_1", StringType()),
        StructField("address_2", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("state", StringType()),
        StructField("phone", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

# The fields of one feed message, in the order the archive stores them.
MESSAGE_TYPE = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("duration", LongType()),
        StructField("event_url", StringType()),
        StructField("mtime", LongType()),
        StructField("payment_required", StringType()),
        StructField("status", StringType()),
        StructField("time", LongType()),
        StructField("utc_offset", LongType()),
        StructField("yes_rsvp_count", LongType()),
        StructField("group", GROUP_TYPE),
        StructField("venue", VENUE_TYPE),
    ]
)

MESSAGE_FIELDS = [f.name for f in MESSAGE_TYPE.fields]

# Raw feed line as landed: a sequence number, the arrival instant, the file it
# landed in and the line itself.
FEED_LINE_SCHEMA = "line_id BIGINT, arrival_ts TIMESTAMP, source_file STRING, value STRING"

# Flat tables at message grain: (output column, path in the message).
EVENTS_COLUMNS = [
    ("description", "description"),
    ("duration", "duration"),
    ("event_url", "event_url"),
    ("group_id", "group.id"),
    ("event_id", "id"),
    ("mtime", "mtime"),
    ("event_name", "name"),
    ("paid_event", "payment_required"),
    ("status", "status"),
    ("time", "time"),
    ("utc_offset", "utc_offset"),
    ("venue_name", "venue.name"),
    ("yes_rsvp_count", "yes_rsvp_count"),
]

CATEGORIES_COLUMNS = [
    ("category_id", "group.category.id"),
    ("category_name", "group.category.name"),
    ("category_shortname", "group.category.shortname"),
]

GROUPS_COLUMNS = [
    ("group_city", "group.city"),
    ("group_country", "group.country"),
    ("group_lat", "group.group_lat"),
    ("group_lon", "group.group_lon"),
    ("group_id", "group.id"),
    ("group_name", "group.name"),
    ("group_state", "group.state"),
    ("category_id", "group.category.id"),
]

VENUES_COLUMNS = [
    ("venue_add1", "venue.address_1"),
    ("venue_add2", "venue.address_2"),
    ("venue_city", "venue.city"),
    ("venue_country", "venue.country"),
    ("venue_lat", "venue.lat"),
    ("venue_lon", "venue.lon"),
    ("venue_name", "venue.name"),
    ("venue_phone", "venue.phone"),
    ("venue_state", "venue.state"),
]

MESSAGE_TABLES = {
    "events": EVENTS_COLUMNS,
    "categories": CATEGORIES_COLUMNS,
    "groups": GROUPS_COLUMNS,
    "venues": VENUES_COLUMNS,
}

EXTRACT_SCHEMA = (
    "extract_row BIGINT, event_id STRING, group_id BIGINT, group_name STRING, "
    "category STRING, status STRING, description STRING"
)
