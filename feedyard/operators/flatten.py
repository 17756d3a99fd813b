"""Flat tables at message grain.

Each message becomes one row of each table: nothing is de-duplicated, so a
ranking over these tables counts messages.  A field is NULL when it or any
enclosing object is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.schema import MESSAGE_TABLES


def flat_table(messages: DataFrame, table: str, *keys: str) -> DataFrame:
    """Project one of ``events``, ``categories``, ``groups`` or ``venues``."""
    columns = MESSAGE_TABLES[table]
    return messages.select(*keys, *[F.col(path).alias(name) for name, path in columns])


def message_tables(messages: DataFrame, *keys: str) -> dict[str, DataFrame]:
    """All four flat tables of the same messages."""
    return {name: flat_table(messages, name, *keys) for name in MESSAGE_TABLES}
