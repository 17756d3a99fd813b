"""Searching current events by words, from a stored index of their descriptions.

A word weighs its count in a text times ``ln((N + 1) / (df + 1))``, where ``df`` of the ``N`` descriptions have it.  The
score of an event is the cosine between the weights of its description and those of the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.text import clean_description
from feedyard.operators.latest import latest
from feedyard.plans import corpus
from feedyard.plans.current import all_versions, event_rows
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder

SEARCHES = ("python data", "sunrise hike", "board games")


def _rarity(texts: Column, having: Column) -> Column:
    return F.log((texts + 1) / (having + 1))


def _word_counts(texts: DataFrame, key: str, cleaned: Column) -> DataFrame:
    """How often each word stands in each text; a text without words has no row."""
    words = F.array_remove(F.split(cleaned, " "), "")
    return texts.select(key, F.explode(words).alias("word")).groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))


def write_index(events: DataFrame, stop_words: list[str], path: str) -> None:
    """Index ``events`` (``event_id``, ``event_name``, ``description``); a null description is left out.

    ``postings`` hold the share of every word in the length of every event's weights.  They are sorted by word over
    all files, so that a search reads only the parts whose range holds one of its words, and a word that very many
    events have is spread over files.  ``words`` hold the rarity of each word; ``events`` are the input, of which searches
    read only the names.
    """
    spark = events.sparkSession
    events.where("description is not null").write.parquet(f"{path}/events")
    described = spark.read.parquet(f"{path}/events")
    texts = described.count()
    _word_counts(described, "event_id", clean_description(F.col("description"), stop_words)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    having = counts.groupBy("word").agg(F.count(F.lit(1)).alias("events"))
    having.withColumn("rarity", _rarity(F.lit(texts), F.col("events"))).sort("word").write.parquet(f"{path}/words")
    weighed = counts.join(spark.read.parquet(f"{path}/words"), "word").where("rarity > 0")
    weight = F.col("count") * F.col("rarity")
    length = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("event_id")))
    postings = weighed.select("word", "event_id", (weight / length).alias("share"))
    postings.repartitionByRange("word", "event_id").sortWithinPartitions("word", "event_id").write.parquet(f"{path}/postings")
    remove_working_folder(spark, f"{path}/counts")


def search_index(spark: SparkSession, path: str, searches: list[str], stop_words: list[str], top: int = 10) -> DataFrame:
    """The ``top`` events for each of ``searches``, different texts, by score and then by event id.

    Reads the index only.  Events without a common word of some weight are left out, whatever their number.
    """
    asked = spark.createDataFrame([(text,) for text in searches], "search string")
    # The words of the searches, which the caller holds as a list, become part of the filters on the index.
    counts = _word_counts(asked, "search", clean_description(F.col("search"), stop_words)).collect()
    words = sorted({row["word"] for row in counts})
    names = spark.read.parquet(f"{path}/events").select("event_id", "event_name")
    rarity = {r["word"]: r["rarity"] for r in spark.read.parquet(f"{path}/words").where(F.col("word").isin(words)).collect()}
    unknown = spark.range(1).select(_rarity(F.lit(names.count()), F.lit(0))).first()[0]
    weights = [(row["search"], row["word"], row["count"] * rarity.get(row["word"], unknown)) for row in counts]
    wanted = spark.createDataFrame(weights, "search string, word string, weight double")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("search")))
    wanted = wanted.withColumn("own", F.try_divide("weight", length))
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(words))
    scores = postings.join(wanted, "word").groupBy("search", "event_id").agg(F.round(F.sum(F.col("share") * F.col("own")), 9).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "event_id")
    best = scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(names, "event_id").select("search", "rank", "event_id", "event_name", "score")


def event_search(spark: SparkSession, root: str, searches: tuple[str, ...] = SEARCHES, index: str | None = None) -> DataFrame:
    """Index the descriptions of current events in the new folder ``index``; the ten events that match each search best."""
    index, stop_words = index or fresh_dir(spark, "event-search"), corpus.stop_words(spark, root)
    events = latest(event_rows(all_versions(spark, root)), "event_id", ["event_name", "description"]).drop("_version")
    write_index(events, stop_words, index)
    return search_index(spark, index, list(searches), stop_words)
