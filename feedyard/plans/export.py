"""Samples and CSV exports of the message archive for modelling.

Rows are chosen by a hash of ``msg_id`` and a seed (see
:mod:`feedyard.operators.sampling`), so the same seed exports the same rows
on any cluster layout, and the export scales with the archive instead of
being limited by one machine's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.sampling import sample_rows
from feedyard.operators.totals import with_id
from feedyard.session import fresh_dir
from feedyard.sources.csv import read_csv, write_csv
from feedyard.sources.tables import read_table

SAMPLE_SEED = 7
SAMPLE_FRACTION = 0.4

EXPORT_SCHEMA = "msg_id BIGINT, event_id STRING, category STRING, status STRING, description STRING"


def sample_messages(
    spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A reproducible sample of archive messages, each kept with probability ``fraction``."""
    messages = read_table(spark, root, "event_messages").select("msg_id", "id", "status", "description")
    return sample_rows(messages, "msg_id", fraction, seed)


def training_extract(messages: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sampled messages with an id: key, event id, category, status and description."""
    rows = sample_rows(with_id(messages), "msg_id", fraction, seed)
    return rows.select(
        "msg_id",
        F.col("id").alias("event_id"),
        F.col("group.category.name").alias("category"),
        "status",
        "description",
    )


def export_training_extract(
    spark: SparkSession, root: str, out: str | None = None, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Write the sampled extract as CSV with a header and return it as read back.

    NULL is written as an empty field and the empty string as ``""``, so both
    come back as they went in.
    """
    target = out or fresh_dir(spark, "training-extract")
    write_csv(training_extract(read_table(spark, root, "event_messages"), fraction, seed), target)
    return read_csv(spark, target, EXPORT_SCHEMA)


# Expected results as SQL for DuckDB.

_KEEP = f"CAST(('0x' || substr(md5('{SAMPLE_SEED}:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000"

SAMPLE_MESSAGES_SQL = f"SELECT msg_id, id, status, description FROM event_messages WHERE {_KEEP}"

EXPORT_TRAINING_EXTRACT_SQL = f"""
SELECT msg_id, id AS event_id, "group".category.name AS category, status, description
FROM event_messages WHERE id IS NOT NULL AND {_KEEP}
"""
