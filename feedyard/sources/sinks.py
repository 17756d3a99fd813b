"""Writers for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedyard.sources.files import exists


def write_tables(tables: dict[str, DataFrame], root: str, mode: str = "overwrite") -> None:
    """Write each table to ``<root>/<name>`` as Parquet, replacing it."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{root.rstrip('/')}/{name}")


def write_dated(df: DataFrame, path: str, date_column: str) -> None:
    """Add ``df`` to a table partitioned by ``date_column``.

    Only the partitions present in ``df`` are replaced, so re-running a report
    for the same date replaces that date's rows instead of doubling them.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column)
        .parquet(path)
    )


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` does not hold yet; return the table.

    Running a job again over the same input therefore adds nothing.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if exists(df.sparkSession, path):
        df = df.join(reader.parquet(path).select(key), key, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)
    return reader.parquet(path)
