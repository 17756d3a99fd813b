"""Export labelling, text cleaning, tokenizing, features and CSV round trips."""

from __future__ import annotations

import html
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from feedyard.functions import text as tx
from feedyard.plans import corpus as c
from feedyard.plans import export as e
from tests.helpers import assert_same_rows

CORPUS_QUERIES = [
    (c.two_class_filter, c.TWO_CLASS_FILTER_SQL),
    (c.drop_incomplete_rows, c.DROP_INCOMPLETE_SQL),
    (c.binarize_category, c.BINARIZE_CATEGORY_SQL),
    (c.category_training_rows, c.CATEGORY_TRAINING_ROWS_SQL),
    (c.split_75_25, c.SPLIT_75_25_SQL),
    (c.strip_markup, c.STRIP_MARKUP_SQL),
    (c.letter_tokens, c.LETTER_TOKENS_SQL),
    (c.remove_stop_words, c.REMOVE_STOP_WORDS_SQL),
    (c.clean_descriptions, c.CLEAN_DESCRIPTIONS_SQL),
    (c.regex_tokens, c.REGEX_TOKENS_SQL),
    (c.whitespace_tokens, c.WHITESPACE_TOKENS_SQL),
    (c.table_profile, c.TABLE_PROFILE_SQL),
    (c.class_counts, c.CLASS_COUNTS_SQL),
    (c.csv_round_trip, c.CSV_ROUND_TRIP_SQL),
    (e.sample_messages, e.SAMPLE_MESSAGES_SQL),
    (e.export_training_extract, e.EXPORT_TRAINING_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CORPUS_QUERIES, ids=[j.__name__ for j, _ in CORPUS_QUERIES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables, job, sql):
    root = os.path.join(data_root, tables)
    assert_same_rows(job(spark, root), root, sql)


CLEANING_CASES = [
    ("<p>Learn <b>Python</b> &amp; R in 2017!</p>", "learn python r"),
    ("<p>Hike</p><p>the café trail</p>", "hikethe caf trail"),
    ("<i>Run, run and RUN</i>", "run run run"),
    ("<p>use &lt;div&gt; tags</p>", "use div tags"),
    ("", ""),
    (None, None),
]


def test_hand_written_cleaning(spark, medium):
    words = c.stop_words(spark, medium)
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING_CASES)], "k int, t string")
    got = {r.k: r.cleaned for r in df.select("k", tx.clean_description(F.col("t"), words).alias("cleaned")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CLEANING_CASES)}


def _python_strip(text):
    pattern = re.compile(r"<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[/!?]?[a-z][^>]*>", re.I | re.S)
    return None if text is None else html.unescape(pattern.sub("", text))


def test_strip_markup_against_python(spark, medium):
    got = {r.extract_row: r.text for r in c.strip_markup(spark, medium).collect()}
    raw = {r.extract_row: r.description for r in c.extract(spark, medium).collect()}
    assert got == {k: _python_strip(v) for k, v in raw.items()}


def test_strip_markup_odd_cases(spark):
    # Made-up markup: script, style, comment, entity forms and a stray '<'.
    cases = [
        "<script>var x = '<b>';</script>a<style>p{}</style>b<!-- c -->d",
        "x &lt;div&gt; &amp;amp; &apos;q&apos; &#65;&#x42; 3 < 4",
        "<P CLASS='x'>Up</P><br/>",
    ]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = [r[0] for r in df.select(tx.strip_markup(F.col("t"))).collect()]
    assert got == [_python_strip(t) for t in cases]


def _python_whitespace_tokens(text):
    trimmed = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", text)
    return [] if trimmed == "" else re.split(r"[ \t\n\x0b\f\r]", trimmed.lower())


def test_whitespace_tokens_rules(spark):
    cases = [" a  B\tc ", "x", "", "   ", "\ta\n\nb\r\n"]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = [list(r[0]) for r in df.select(tx.whitespace_tokens(F.col("t"))).collect()]
    assert got == [_python_whitespace_tokens(t) for t in cases]
    assert got[0] == ["", "a", "", "b", "c"]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain-Python 32-bit MurmurHash3 (x86), as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(k):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    h = seed
    blocks = len(data) // 4
    for i in range(blocks):
        h ^= mix(int.from_bytes(data[4 * i : 4 * i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * blocks :]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_sample_is_reproducible_and_near_fraction(spark, medium):
    first = e.sample_messages(spark, medium).select("msg_id")
    second = e.sample_messages(spark, medium).select("msg_id")
    other = e.sample_messages(spark, medium, seed=8).select("msg_id")
    assert first.exceptAll(second).count() == 0
    assert first.exceptAll(other).count() > 0
    n = spark.read.parquet(f"{medium}/event_messages.parquet").count()
    k = first.count()
    assert abs(k - 0.4 * n) <= 3 * math.sqrt(0.24 * n) + 1


def test_split_75_25_keeps_events_together(spark, medium):
    rows = c.training_rows(c.extract(spark, medium), c.stop_words(spark, medium))
    sides = c.split_training_rows(rows)
    mixed = sides.groupBy("event_id").agg(F.countDistinct("side").alias("n")).where("n > 1")
    assert mixed.count() == 0
    n, test = sides.count(), sides.where("side = 'test'").count()
    assert abs(test - 0.25 * n) <= 3 * math.sqrt(0.1875 * n) + 1


def test_cleaning_laws(spark, medium):
    words = c.stop_words(spark, medium)
    once = c.clean_descriptions(spark, medium).where("cleaned IS NOT NULL")
    twice = once.select("extract_row", tx.clean_description(F.col("cleaned"), words).alias("cleaned"))
    assert once.exceptAll(twice).count() == 0
    bad = once.where(~F.col("cleaned").rlike("^([a-z]+( [a-z]+)*)?$"))
    assert bad.count() == 0


def test_drop_incomplete_twice_changes_nothing(spark, medium):
    from feedyard.operators.labels import drop_incomplete

    once = c.drop_incomplete_rows(spark, medium)
    assert drop_incomplete(once).exceptAll(once).count() == 0 and once.count() == drop_incomplete(once).count()
