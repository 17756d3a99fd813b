"""Labelling and filtering of text corpora for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_LABELS = {"upcoming": 0, "suggested": 1}
CATEGORY_LABELS = {"outdoors/adventure": 0, "tech": 1}
TWO_CLASSES = ["outdoors/adventure", "tech"]


def label_of(value: Column, labels: dict[str, int]) -> Column:
    """Map exact text values to integer labels; anything else gives NULL."""
    result = None
    for text, label in labels.items():
        result = (F.when if result is None else result.when)(value == F.lit(text), F.lit(label))
    return result.cast("bigint")


def labelled(df: DataFrame, value: Column, labels: dict[str, int], name: str) -> DataFrame:
    """Add label column ``name`` and keep only rows with a known label."""
    return df.withColumn(name, label_of(value, labels)).where(F.col(name).isNotNull())


def two_class_filter(df: DataFrame, classes: list[str] = TWO_CLASSES, column: str = "category") -> DataFrame:
    """Rows whose ``column`` equals one of ``classes`` exactly."""
    return df.where(F.col(column).isin(*classes))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column (an empty string is not NULL)."""
    return df.na.drop(how="any")


def binarize(value: Column, positive: str = "tech") -> Column:
    """1 when ``value`` is exactly ``positive``, else 0 (NULL included)."""
    return F.when(value == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
