"""Predicting the category of incoming messages with a model that learned from the archive."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.functions.feed import classify_lines, expand_message, valid_lines
from feedyard.functions.text import letter_tokens, strip_markup
from feedyard.operators.totals import with_id
from feedyard.plans.models import written
from feedyard.session import fresh_dir
from feedyard.sources.files import exists
from feedyard.sources.tables import read_table, stream_feed_lines
from feedyard.streaming.batches import run_to_end

N_BUCKETS = 1 << 14
LABELLED = "line_id bigint, category_name string, predicted_name string"


def described(messages: DataFrame, *keys: str) -> DataFrame:
    """Messages with a description: ``keys``, ``category_name`` as sent, and the ``words`` of the description."""
    words = letter_tokens(strip_markup(F.col("description")))
    named = F.col("group.category.name").alias("category_name")
    return messages.where("description is not null").select(*keys, named, words.alias("words"))


def train_labeller(messages: DataFrame, path: str) -> None:
    """Learn to tell the category name from the description; save the model in ``<path>/model``.

    The regression sums its gradients where the rows are, so the archive may be of any size.  Messages without a
    category teach nothing; if there are no others, no model is saved.
    """
    rows = written(described(messages).where("category_name is not null"), f"{path}/rows")
    if rows.isEmpty():
        return
    indexed = StringIndexer(inputCol="category_name", outputCol="label").fit(rows)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=N_BUCKETS, binary=True),
        LogisticRegression(regParam=0.01, maxIter=30),
        IndexToString(inputCol="prediction", outputCol="predicted_name", labels=indexed.labels),
    ]
    Pipeline(stages=stages).fit(indexed.transform(rows)).write().overwrite().save(f"{path}/model")


def label_messages(messages: DataFrame, path: str) -> DataFrame:
    """Messages with a description (``line_id``, ``category_name``) and the name that the saved model gives them."""
    rows = described(messages, "line_id")
    if exists(messages.sparkSession, f"{path}/model"):
        rows = PipelineModel.load(f"{path}/model").transform(rows)
    else:
        rows = rows.withColumn("predicted_name", F.lit(None).cast("string"))
    return rows.select("line_id", "category_name", "predicted_name")


def start_labelling(lines: DataFrame, model: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Label a stream of feed lines and append the result to ``out``, each line once."""
    messages = expand_message(valid_lines(classify_lines(lines)), "line_id")
    writer = label_messages(messages, model).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start(out)


def label_live_messages(spark: SparkSession, root: str) -> DataFrame:
    """Learn from archive messages, then label the feed as a stream."""
    base = fresh_dir(spark, "live-labels")
    train_labeller(with_id(read_table(spark, root, "event_messages")), base)
    run_to_end(start_labelling(stream_feed_lines(spark, root), base, f"{base}/labelled", f"{base}/checkpoint"))
    return spark.read.schema(LABELLED).parquet(f"{base}/labelled")
