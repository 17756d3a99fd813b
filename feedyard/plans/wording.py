"""What sets the event descriptions of a category apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.text import clean_description
from feedyard.operators.latest import latest
from feedyard.plans import corpus
from feedyard.plans.current import all_versions, current_categories_of, current_groups_of, event_rows
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder


def described_categories(versions: DataFrame) -> DataFrame:
    """Current events with a description (``event_id``, ``description``) and the ``category_name`` of their group."""
    events = latest(event_rows(versions), "event_id", ["group_id", "description"]).where("description is not null")
    categories = current_categories_of(versions).select("category_id", "category_name").where("category_name is not null")
    groups = current_groups_of(versions).select("group_id", "category_id").join(categories, "category_id")
    return events.join(groups, "group_id").select("event_id", "description", "category_name")


def telling_phrases(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pairs of neighbouring words that stand out most in each category.

    ``events`` holds ``category_name`` and ``words``, the cleaned text.  A phrase counts once for each event.  The score
    is the log-likelihood ratio of the four cells in or out of the category, with or without the phrase; only
    phrases with a greater share inside than outside count.
    """
    words = F.split("words", " ")
    phrases = F.array_distinct(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))
    # The last word has no neighbour.
    phrases = F.filter(phrases, lambda phrase: F.contains(phrase, F.lit(" ")))
    sizes = events.groupBy("category_name").agg(F.count(F.lit(1)).alias("inside"))
    total = events.count()
    both = events.select("category_name", F.explode(phrases).alias("phrase")).groupBy("phrase", "category_name").agg(F.count(F.lit(1)).alias("events"))
    everywhere = both.groupBy("phrase").agg(F.sum("events").alias("everywhere"))
    cells = both.join(everywhere, "phrase").join(sizes, "category_name").where(F.col("inside") < total)
    a, row, column = F.col("events"), F.col("inside"), F.col("everywhere")

    def part(observed, one, other):
        return F.when(observed > 0, observed * F.log(observed * F.lit(float(total)) / (one * other))).otherwise(0.0)

    score = part(a, row, column) + part(row - a, row, total - column) + part(column - a, total - row, column) + part(
        total - row - column + a, total - row, total - column
    )
    scored = cells.where(a * (total - row) > (column - a) * row).withColumn("score", F.round(2 * score, 6))
    order = Window.partitionBy("category_name").orderBy(F.desc("score"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "category_name", "rank", "phrase", "events", "score"
    )


def category_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The ten phrases that set the event descriptions of each category apart."""
    versions, texts, out = (fresh_dir(spark, name) for name in ("versions", "cleaned-events", "category-phrases"))
    all_versions(spark, root).write.parquet(versions)
    words = clean_description(F.col("description"), corpus.stop_words(spark, root))
    described_categories(spark.read.parquet(versions)).select("category_name", words.alias("words")).write.parquet(texts)
    telling_phrases(spark.read.parquet(texts)).write.parquet(out)
    for folder in (versions, texts):
        remove_working_folder(spark, folder)
    return spark.read.parquet(out)
