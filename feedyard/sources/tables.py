"""Reading named Parquet tables, raw feed files and streams of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedyard.schema import FEED_LINE_SCHEMA, MESSAGE_TABLES
from feedyard.sources.files import is_file


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: str | StructType,
    max_files: int | None = None,
    single_file: bool | None = None,
) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of new files.

    The table may be a single file or a folder of part files; new files that
    appear later are picked up by the next micro-batch.  ``single_file``
    states the layout; when it is None the path itself is looked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if single_file is None:
        single_file = is_file(spark, path)
    if single_file:
        # A file stream source watches folders: watch the parent, filtered to this file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def stream_feed_lines(
    spark: SparkSession, root: str, max_files: int | None = None, single_file: bool | None = None
) -> DataFrame:
    """The ``feed_lines`` table under ``root`` as a stream."""
    return stream_table(spark, root, "feed_lines", FEED_LINE_SCHEMA, max_files, single_file)


def scan_json(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Nested JSON lines from a path or glob; the schema is inferred only when not given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """The same files as unparsed lines (column ``value``)."""
    return spark.read.text(path)


def scan_message_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Load the four message tables written by the batch ETL."""
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in MESSAGE_TABLES}
