"""Predicting the category of groups from what their events say."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import letter_tokens, strip_markup
from feedyard.operators.sampling import split_sides
from feedyard.plans.current import all_versions, current_events_of, current_groups_of
from feedyard.plans.models import FOREST_SEED, SPLIT_SEED, accuracy, written
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder

N_BUCKETS = 1000
TREES = 100


def group_words(events: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Per group with a non-empty description, in how large a share of its events each hashed word occurs.

    Words are counted before they meet, so a group with very many events costs one row for each bucket and task.
    """
    described = events.where("group_id is not null and description <> ''")
    buckets = F.array_distinct(F.transform(letter_tokens(strip_markup(F.col("description"))), lambda w: F.pmod(F.hash(w), F.lit(n_buckets))))
    # Bucket -1 counts the events themselves.
    found = described.select("group_id", F.explode(F.array_append(buckets, F.lit(-1))).alias("bucket")).groupBy("group_id", "bucket").count()
    counts = found.groupBy("group_id").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias("counts"))
    share = lambda k: F.coalesce(F.col("counts")[k], F.lit(0)) / F.col("counts")[F.lit(-1)]
    return counts.select("group_id", F.transform(F.sequence(F.lit(0), F.lit(n_buckets - 1)), share).alias("shares"))


def predict_categories(groups: DataFrame, out: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit a forest on three quarters of the labelled groups; predict the others and those without ``category_id``.

    ``groups`` holds ``group_id``, ``category_id`` and ``shares``.  Under ``out``: the model, the predictions and their accuracy
    on held-out groups.  With a single category in training it is predicted throughout, without any nothing is.
    """
    spark = groups.sparkSession
    sides = written(split_sides(groups, F.col("group_id"), 0.25, seed), f"{out}/groups")
    sides = sides.withColumn("features", array_to_vector("shares")).withColumn("name", F.col("category_id").cast("string"))
    train = sides.where("side = 'train' and category_id is not null")
    rest = sides.where("side = 'test' or category_id is null")
    names = [r[0] for r in train.groupBy("name").count().orderBy(F.desc("count"), "name").select("name").collect()]
    if len(names) > 1:
        indexed = StringIndexer(inputCol="name", outputCol="label").fit(train)
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=12, seed=FOREST_SEED).fit(indexed.transform(train))
        forest.write().overwrite().save(f"{out}/forest")
        predicted = F.get(F.array(*map(F.lit, indexed.labels)), F.col("prediction").cast("int"))
        rest = forest.transform(rest)
    else:
        predicted = F.lit(names[0] if names else None)
    found = rest.select("group_id", "category_id", predicted.cast("bigint").alias("predicted_id"))
    found = written(found, f"{out}/predictions")
    held_out = found.where("category_id is not null").toDF("group_id", "actual", "predicted")
    accuracy(held_out).write.mode("overwrite").parquet(f"{out}/accuracy")
    return spark.read.parquet(f"{out}/predictions")


def predict_group_categories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The predicted category of held-out groups and of groups without one, from the words of their current events."""
    out, folder = out or fresh_dir(spark, "group-categories"), fresh_dir(spark, "versions")
    all_versions(spark, root).write.parquet(folder)
    versions = spark.read.parquet(folder)
    groups = current_groups_of(versions).select("group_id", "category_id").join(group_words(current_events_of(versions)), "group_id")
    found = predict_categories(groups, out)
    remove_working_folder(spark, folder)
    return found
