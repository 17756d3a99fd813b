"""Event search, RSVP forecasts and live category labels."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedyard.functions.text import clean_description
from feedyard.plans import corpus, current, forecast, search
from feedyard.plans.feed import feed_messages
from feedyard.streaming import labelling
from feedyard.streaming.batches import run_to_end
from tests.helpers import spark_rows
from tests.test_streaming import FeedDrip


def by_full_scan(texts: dict[str, str], searches: dict[str, str]) -> dict[str, list[tuple[float, str]]]:
    """The ten best (score, event) per search, comparing the cleaned search with every cleaned text."""
    counts = {key: Counter(text.split()) for key, text in texts.items()}
    having = Counter(word for count in counts.values() for word in count)
    weigh = lambda count: {w: n * math.log((len(texts) + 1) / (having[w] + 1)) for w, n in count.items()}
    length = lambda weights: math.sqrt(math.fsum(x * x for x in weights.values()))
    weights, found = {key: weigh(count) for key, count in counts.items()}, {}
    for asked, cleaned in searches.items():
        own, scored = weigh(Counter(cleaned.split())), []
        for key, other in weights.items():
            both = math.fsum(x * other.get(w, 0) for w, x in own.items())
            scored.append((-round(both / (length(own) * length(other)), 9) if both else 0, key))
        found[asked] = [(-score, key) for score, key in sorted(scored)[:10] if score]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_equals_a_full_scan(spark, data_root, scratch, folder):
    root, index = os.path.join(data_root, folder), f"{scratch}/search-{folder}"
    search.event_search(spark, root, index=index)
    searches = ["python data", "Data the PYTHON", "hike hike sunrise nosuchword", "nosuchword", "", "<b>board</b> games, games"]
    stop_words = corpus.stop_words(spark, root)
    cleaned = clean_description(F.col("text"), stop_words)
    asked = dict(spark.createDataFrame([(s,) for s in searches], "text string").select("text", cleaned).collect())
    events = current.current_events(spark, root).where("description is not null").withColumnRenamed("description", "text")
    want = by_full_scan(dict(events.select("event_id", cleaned).collect()), asked)
    found = search.search_index(spark, index, searches, stop_words).orderBy("search", "rank").collect()
    got = {asked: [(row.score, row.event_id) for row in found if row.search == asked] for asked in searches}
    assert {s: [key for _, key in rows] for s, rows in got.items()} == {s: [key for _, key in rows] for s, rows in want.items()}
    assert all(abs(a[0] - b[0]) < 2e-9 for s in searches for a, b in zip(got[s], want[s], strict=True))
    assert got["python data"] == got["Data the PYTHON"] != [] and got["nosuchword"] == got[""] == []


def test_search_reads_matching_postings_only(spark, medium, scratch):
    index = f"{scratch}/search-pushed"
    search.event_search(spark, medium, index=index)
    plan = search.search_index(spark, index, ["python data"], [])._jdf.queryExecution().toString()
    assert "In(word, [data,python])" in plan and "description" not in plan.partition("== Physical Plan ==")[2]


def test_search_without_events(spark, scratch):
    events = spark.createDataFrame([("a", "x", None)], "event_id string, event_name string, description string")
    search.write_index(events, [], f"{scratch}/search-none")
    assert search.search_index(spark, f"{scratch}/search-none", ["python"], []).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_the_mean(spark, data_root, scratch, folder):
    out = f"{scratch}/forecast-{folder}"
    found = forecast.forecast_rsvps(spark, os.path.join(data_root, folder), out)
    error = spark.read.parquet(f"{out}/error").first()
    assert error.events == found.count() >= 50 and error.error < error.error_of_mean
    assert found.where("predicted is null or isnan(predicted) or predicted = double('infinity')").isEmpty()
    n = spark.read.parquet(f"{out}/events").count()
    assert abs(found.count() - 0.25 * n) <= 3 * math.sqrt(0.1875 * n) + 1


def test_forecast_facts_come_from_earlier_versions(spark, scratch):
    schema = "event_id string, version long, mtime long, time long, yes_rsvp_count long, is_current boolean"
    rows = [("a", 1, None, 0, 99, False), ("a", 2, 10, 10, 3, False), ("a", 3, 20, 20, 7, False), ("a", 4, 20, 20, 50, True),
            ("b", 1, 5, 5, 3, False), ("b", 2, 5, 5, 4, True), ("c", 1, 1, 1, 1, True), ("d", 1, 1, 1, 1, False), ("d", 2, 2, 2, None, True)]
    facts = forecast.earlier_facts(spark.createDataFrame(rows, schema))
    found = {r.event_id: (r.actual, r.known, round(math.expm1(r.accepted))) for r in facts.collect()}
    assert found == {"a": (50, 1.0, 3), "b": (4, 0.0, 0)}
    changed = facts.withColumn("actual", F.when(F.col("event_id") == "a", 1).otherwise(F.col("actual")))
    assert forecast.forecast(changed.limit(0), f"{scratch}/no-events").count() == 0


def test_current_counts_of_held_out_events_change_no_forecast(spark, medium, scratch):
    facts = forecast.earlier_facts(forecast.current_events_history(spark, medium))
    first = forecast.forecast(facts, f"{scratch}/forecast-a").select("event_id", "predicted")
    held_out = first.select("event_id", F.lit(1000).alias("other"))
    changed = facts.join(held_out, "event_id", "left").withColumn("actual", F.coalesce("other", "actual")).drop("other")
    again = dict(forecast.forecast(changed, f"{scratch}/forecast-b").select("event_id", "predicted").collect())
    assert {key: round(value, 6) for key, value in again.items()} == {key: round(value, 6) for key, value in first.collect()}


def test_live_labels_beat_the_majority_and_survive_restarts(spark, medium, scratch):
    found = labelling.label_live_messages(spark, medium)
    named = found.where("category_name is not null").selectExpr("category_name = 'tech' as tech", "predicted_name = 'tech' as found")
    right, tech = named.selectExpr("avg(int(tech = found))", "avg(int(tech))").first()
    assert named.count() >= 50 and right > max(tech, 1 - tech)
    assert found.count() == found.select("line_id").distinct().count() == feed_messages(spark, medium).where("description is not null").count()

    model, out = f"{scratch}/labels", f"{scratch}/labels/labelled"
    labelling.train_labeller(current.archive_versions(spark, medium), model)
    drip = FeedDrip(spark, medium)
    for released in (1, 3, 3, 4):
        drip.release(released)
        run_to_end(labelling.start_labelling(drip.stream(spark), model, out, f"{scratch}/labels/checkpoint"))
    assert spark_rows(spark.read.schema(labelling.LABELLED).parquet(out)) == spark_rows(found)


@pytest.mark.parametrize("names,expected", [([None], {None}), (["art", None, "art"], {"art"})])
def test_live_labels_with_few_names(spark, scratch, names, expected):
    schema = "line_id long, description string, group struct<category: struct<name: string>>"
    rows = spark.createDataFrame([(k, "some words", ((name,),)) for k, name in enumerate(names)] + [(9, "", None), (10, None, None)], schema)
    path = f"{scratch}/labels-{len(names)}"
    labelling.train_labeller(rows, path)
    found = labelling.label_messages(rows, path).collect()
    assert len(found) == len(names) + 1 and {row.predicted_name for row in found} == expected
