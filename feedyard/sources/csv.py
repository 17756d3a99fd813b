"""CSV extracts for modelling.

Descriptions hold quotes, commas and CR/LF line breaks, so fields are quoted
when needed, quotes are escaped by doubling, white space is kept as is and
records may span lines on reading.

NULL and the empty string stay distinct: the writer leaves NULL as an empty
unquoted field and writes the empty string as ``""``.  The reader's NULL
marker is a single NUL character, which an unquoted empty field takes on, so
only those fields become NULL while ``""`` reads back as the empty string.  (A
field holding exactly one NUL character would also read as NULL.)  Files with
multi-line records cannot be split, so readers parallelise over part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {**_COMMON, "nullValue": "", "lineSep": "\n"}

READ_OPTIONS = {**_COMMON, "nullValue": "\u0000", "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV part files with a header under ``path``."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV part files written by :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
