"""Folders on any storage that Spark reaches, through Hadoop's file system interface."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def is_file(spark: SparkSession, path: str) -> bool:
    storage, location = _located(spark, path)
    return storage.exists(location) and storage.getFileStatus(location).isFile()


def folder_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers ``n`` of the finished folders ``<path>/<column>=n``, in ascending order."""
    storage, location = _located(spark, path)
    if not storage.exists(location):
        return []
    names = [status.getPath().getName() for status in storage.listStatus(location)]
    numbers = sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{column}="))
    return [n for n in numbers if storage.exists(_located(spark, f"{path}/{column}={n}/_SUCCESS")[1])]


def exists(spark: SparkSession, path: str) -> bool:
    storage, location = _located(spark, path)
    return storage.exists(location)


def place_single_files(spark: SparkSession, written: str, column: str, target: str) -> None:
    """Move the one file of each folder ``<written>/<column>=<path>`` to ``<target>/<path>``.

    A file that is there already is an error."""
    storage, location = _located(spark, written)
    path = spark._jvm.org.apache.hadoop.fs.Path
    for folder in storage.listStatus(location):
        name = folder.getPath().getName()
        if name.startswith(f"{column}="):
            (part,) = [f.getPath() for f in storage.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-")]
            place = path(f"{target}/{unquote(name.partition('=')[2])}")
            storage.mkdirs(place.getParent())
            if storage.exists(place) or not storage.rename(part, place):
                raise FileExistsError(f"cannot write {place}")


def url_path(spark: SparkSession, path: str) -> str:
    """The absolute ``path`` within its storage, encoded as in the names of files that Spark reads."""
    storage, location = _located(spark, path)
    return storage.makeQualified(location).toUri().getRawPath()


def remove_working_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made for its own intermediate data."""
    storage, location = _located(spark, path)
    storage.delete(location, True)
