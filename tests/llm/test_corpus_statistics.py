"""Languages, source divergence and phrases against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedyard.llm import divergence, languages, phrases
from tests.llm import brute

ROWS = "doc_id long, lang string, source string, text string, score string, term string"


@pytest.fixture(scope="module")
def rows():
    """Texts in three invented languages with shared expressions, very long and odd ones."""
    pick, found = random.Random(11), []
    words = {lang: [lang + "".join(pick.choice(letters) for _ in range(4)) for _ in range(30)] for lang, letters in (("x", "abcé"), ("y", "opqß"), ("", "漢字kl"))}
    for k in range(240):
        lang = pick.choice(sorted(words))
        parts = [pick.choice(words[lang][: pick.choice((3, 30))]) for _ in range(pick.randrange(1, 40))]
        parts[len(parts) // 2] = pick.choice(("New York", "new york City;", "per\tse", "a a a", "in so far as"))
        found.append((lang, pick.choice(("s1", "s2", "s3", "")), pick.choice((" ", ", ", "  ", "\n")).join(parts)))
    found += [(None, None, None), ("x", "only", None), ("x", "s1", ""), (None, "s1", "Deja vu 12"), ("z", "s1", "one"), found[0], found[0]]
    found.append(("y", "s2", "Opq new YORK " * 40_000))
    return [(k, *row, "mine", "mine") for k, row in enumerate(found)]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.xxhash64(term) % 7])
def test_divergence_equals_a_count_of_all_terms_even_if_digests_collide(spark, rows, digest):
    docs = spark.createDataFrame(rows, ROWS).repartition(4)
    found = divergence.source_divergence(docs, digest=digest)
    assert sorted(map(tuple, found.collect())) == sorted(brute.source_divergence([r[1:4] for r in rows]))
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def test_shares_stay_exact_beyond_64_bits():
    counts, totals = np.array([1, 10**14, 10**15]), np.array([3, 7 * 10**14, 10**15 + 1])
    assert divergence._shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals, strict=True)]


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_phrases_equal_a_count_of_all_whatever_the_sample(spark, rows, sample):
    docs = spark.createDataFrame(rows, ROWS).repartition(4)
    found = phrases.mine_phrases(docs, min_count=5, top=40, sample=sample)
    assert sorted(map(tuple, found.collect())) == sorted(brute.phrases([(r[1], r[3]) for r in rows], 5, 40))
    assert phrases.mine_phrases(docs.limit(0), sample=sample).isEmpty()


def test_languages_are_told_apart_on_texts_not_seen(spark, rows):
    docs = spark.createDataFrame(rows, ROWS)
    profiles = languages.learn_languages(docs.where("doc_id % 2 = 0"))
    assert list(profiles) == ["", "x", "y", "z"]
    found = {r.doc_id: r for r in languages.detect_languages(docs, profiles).collect()}
    assert len(found) == len(rows)
    seen = [(found[r[0]].lang_pred == r[1], r[0]) for r in rows if r[0] % 2 and r[0] < 240]
    assert sum(right for right, _ in seen) > 0.97 * len(seen)
    assert [(r.lang_pred, r.score) for r in map(found.get, (240, 241, 242))] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_labels_or_letters(spark):
    docs = spark.createDataFrame([(1, "12 - 漢", None), (None, "word", "x"), (2, " .3\n", "x"), (2, "", None)], "doc_id long, text string, lang string")
    assert languages.learn_languages(docs) == {} == languages.learn_languages(docs.limit(0))
    assert [tuple(r) for r in languages.detect_languages(docs, {}).where("doc_id = 1").collect()] == [(1, "und", 0.0)]
    one = languages.learn_languages(docs.fillna({"doc_id": 3}))
    assert sorted((r.doc_id or 0, r.lang_pred) for r in languages.detect_languages(docs, one).collect()) == [(0, "x"), (1, "x"), (2, "und"), (2, "und")]


def test_texts_are_bundled_alike_in_any_cut(monkeypatch):
    import pyarrow as pa

    texts = pa.array([" one two ", " ", " é ", "  a-b ", f" {'many words ' * 50} "])
    whole = np.concatenate([v for _, v in languages.text_vectors(texts)])
    for name, value in (("_RUNS", 7), ("_TEXTS", 2), ("_KINDS", 3)):
        monkeypatch.setattr(languages, name, value)
    assert np.array_equal(np.concatenate([v for _, v in languages.text_vectors(texts)]), whole)
    a, b, c = languages.letter_vectors(np.array([ord("é")] * 3, np.uint32))
    assert np.array_equal(whole[2], np.roll(languages.letter_vectors(np.array([32]))[0], 2) * np.roll(b, 1) * languages.letter_vectors(np.array([32]))[0])
