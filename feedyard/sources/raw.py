"""The raw store: plain files of JSON lines in folders of year, month, day and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import fresh_dir
from feedyard.sources.files import place_single_files, remove_working_folder, url_path


def write_raw_files(lines: DataFrame, store: str) -> None:
    """Write ``value`` of each line, unchanged and followed by a line feed, to the file ``source_file`` below ``store``.

    A file holds its lines in the order of ``line_id``.  The files are written by Spark tasks and then moved
    into place one by one.
    """
    spark, folder = lines.sparkSession, fresh_dir(lines.sparkSession, "raw-files")
    rows = lines.select("source_file", "line_id", "value").repartition("source_file")
    ordered = rows.sortWithinPartitions("source_file", "line_id").select("source_file", "value")
    ordered.write.partitionBy("source_file").option("lineSep", "\n").text(folder)
    place_single_files(spark, folder, "source_file", store)
    remove_working_folder(spark, folder)


def scan_raw_files(spark: SparkSession, store: str, pattern: str | None = None) -> DataFrame:
    """The lines (``value``) of the files below ``store`` that match ``pattern``, with their ``source_file``.

    Only line feeds separate lines.  Without a pattern all files count; no other files are read.
    """
    reader = spark.read.option("lineSep", "\n")
    lines = reader.text(f"{store}/{pattern}") if pattern else reader.option("recursiveFileLookup", "true").text(store)
    # File names come encoded as in a URL, except that a plus sign stands for itself.
    name, folder = F.col("_metadata.file_path"), url_path(spark, store)
    below = F.substr(name, F.instr(name, folder) + len(folder) + 1)
    return lines.select(F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("source_file"), "value")
