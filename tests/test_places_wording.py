"""Merged venues against all pairs of venues, and telling phrases against a plain count."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedyard.plans import current, wording


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def metres(a, b):
    p, l, q, m = map(math.radians, (*a, *b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def plain_places(venues):
    """Places by comparing all pairs."""
    label = list(range(len(venues)))
    names = [None if v.venue_name is None else re.sub(r"\s+", " ", v.venue_name.lower()).strip() for v in venues]
    whole = [k for k, v in enumerate(venues) if None not in (names[k], v.venue_lat, v.venue_lon)]
    for i in whole:
        for j in whole:
            a, b = venues[i], venues[j]
            if i < j and abs(a.venue_lat - b.venue_lat) < 0.01 and metres((a.venue_lat, a.venue_lon), (b.venue_lat, b.venue_lon)) <= 150:
                if 5 * edits(names[i], names[j]) <= max(len(names[i]), len(names[j])):
                    label = [label[i] if x == label[j] else x for x in label]
    found = Counter()
    for one in set(label):
        members = [v for v, x in zip(venues, label, strict=True) if x == one]
        best = min(members, key=lambda v: (-v.messages, v.venue_name or "", v.venue_lat or 0, v.venue_lon or 0))
        found[best.venue_name, best.venue_lat and round(best.venue_lat, 9), best.venue_lon and round(best.venue_lon, 9), len(members), sum(v.messages for v in members)] += 1
    return found


def test_telling_phrases_equal_a_plain_count(spark, medium):
    rows = [tuple(r) for r in wording.described_categories(current.all_versions(spark, medium)).select("category_name", F.lower(F.regexp_replace("description", "[^a-zA-Z]+", " ")).alias("words")).collect()]
    rows += [("tech", ""), ("tech", "one"), ("tech", "one one one")]
    inside, both, everywhere = Counter(c for c, _ in rows), Counter(), Counter()
    for category, text in rows:
        words = text.split(" ")
        found = {" ".join(pair) for pair in zip(words, words[1:], strict=False)}
        both.update((category, p) for p in found)
        everywhere.update(found)
    scores = {}
    for (category, phrase), a in both.items():
        row, column, n = inside[category], everywhere[phrase], len(rows)
        if a * (n - row) > (column - a) * row:
            cells = [(a, row, column), (row - a, row, n - column), (column - a, n - row, column), (n - row - column + a, n - row, n - column)]
            scores.setdefault(category, []).append((-round(2 * sum(o * math.log(o * n / (r * c)) for o, r, c in cells if o), 6), phrase, a))
    expected = {(c, k, p, a): -s for c, found in scores.items() for k, (s, p, a) in enumerate(sorted(found)[:10], 1)}
    found = {tuple(r)[:4]: r.score for r in wording.telling_phrases(spark.createDataFrame(rows, "category_name string, words string")).collect()}
    assert found == pytest.approx(expected, abs=2e-6)


def test_category_phrases_rank_each_category(spark, medium):
    found = wording.category_phrases(spark, medium)
    ranks = {r.category_name: (r.n, r.most) for r in found.groupBy("category_name").agg(F.count("*").alias("n"), F.max("rank").alias("most")).collect()}
    assert ranks and all(n == most <= 10 for n, most in ranks.values())
