"""Exact copies, license scans, URL filters and chat formatting on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from feedyard.llm import chat, exact, licenses, urls

DOCS = "doc_id long, text string, keep_id string"


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_copies_keep_one_row_and_treat_null_as_empty(spark):
    rows = [(1, "Äb C", "x"), (2, "Äb c", "x"), (3, "äb c", "x"), (4, None, "x"), (5, "", "x"), (6, "Äb c" * 50_000, "x")]
    df = spark.createDataFrame(rows, DOCS)
    found = by_id(exact.with_copies(df, keep="largest"))
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in found.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True),
    }
    assert found[1].text_sha256 == hashlib.sha256("Äb c".encode()).hexdigest()
    kept = exact.drop_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_copy_stays_where_ids_are_null_or_repeat(spark, keep):
    rows = [(1, "a"), (1, "A"), (1, "b"), (2, "a"), (2, "a"), (None, "a"), (None, "c"), (None, "c"), (3, "d"), (3, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = exact.with_copies(df, keep=keep).collect()
    first = {"smallest": 1, "largest": 2}[keep]
    assert len(found) == len(rows)
    assert {(r.text.lower(), r.keep_id, r.group_size) for r in found} == {("a", first, 5), ("b", 1, 1), ("c", None, 2), ("d", 3, 2)}
    kept = [(r.text.lower(), r.doc_id) for r in exact.drop_copies(df, keep=keep).collect()]
    assert sorted(kept) == [("a", first), ("b", 1), ("c", None), ("d", 3)]


def test_callers_columns_keep_their_values(spark):
    added = ["keep_id", "group_size", "kept", "text_sha256", "_row", "_digest", "column0"]
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (2, "b")], "doc_id long, text string").select("*", *[F.lit(f"my {c}").alias(c) for c in added])
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a", *[f"my {c}" for c in added]), (2, "b", *[f"my {c}" for c in added])]


def test_copies_of_one_text_that_fills_most_of_the_table(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    assert exact.drop_copies(df).count() == 1001


def test_operators_on_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact.with_copies(docs).isEmpty()
    assert licenses.scan_licenses(docs).isEmpty()
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_licenses_count_phrases_and_find_changed_notices(spark):
    notice = licenses.NOTICES["mit"].split()
    changed = " ".join(notice[:8] + ["extra", "words"] + notice[8:])
    rows = [
        (1, "Under the MIT-License; x CC BY-NC cc by nc"),
        (2, None),
        (3, "under the mit licenses"),
        (4, changed),
        (5, "Apache License, Version 2.0"),
        (5, "Apache License, Version 2.0"),
        (None, "é under the mit licenseé"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() == len(rows)
    found = by_id(found)
    values = {k: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for k, r in found.items()}
    assert values[1] == (11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit")
    assert values[2] == (0, 0, None, None, "", "")
    assert values[3][1:] == (0, None, None, "", "")
    assert values[4][1:] == (0, None, None, "", "mit")
    assert values[5] == (5, 1, 0, 0, "apache-2", "apache-2")
    assert values[None][1] == 0
    assert found[1].score == 1 and 0.7 < found[4].score < 1 and found[2].score == 0


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("https://A.Example.NET/en/x?y", ("a.example.net", "/en/x", "example.net/en/", "allow")),
        ("http://example.net/de/", ("example.net", "/de/", "net/", "block")),
        ("http://badexample.com/de/", ("badexample.com", "/de/", None, None)),
        ("http://x.org/fr/a#b", ("x.org", "/fr/a", "org/fr/", "allow")),
        ("no scheme/net/", ("", "", None, None)),
        ("", ("", "", None, None)),
        (None, ("", "", None, None)),
    ],
)
def test_longest_rule_wins(spark, url, expected):
    row = urls.filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (row.host, row.path, row.rule) == expected[:3]
    assert expected[3] in (None, row.verdict)


def test_mined_rules_judge_urls_that_no_rule_covers(spark):
    rows = [(k, f"http://casino{k % 3}.site.net/win/{k}") for k in range(40)]
    rows += [(k, f"http://news.example.net/en/{k}") for k in range(40, 80)]
    rows += [(100, "http://other.com/win/1"), (101, "http://other.com/news/en/1"), (101, "http://other.com/news/en/1")]
    rows += [(102, "http://other.com/?a=1"), (102, "http://other.com/?1=a")]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), min_support=0.1)
    assert found.count() == len(rows)
    found = by_id(found, "page_id")
    assert found[100].verdict == "block" and found[101].verdict == "allow"


def test_urls_that_share_many_tokens_do_not_multiply_rules(spark):
    shared = "&".join(f"utm{k}=v{k}" for k in range(30))
    rows = [(k, f"http://{'casino.net/win' if k % 2 else 'example.net/en/news'}/{k}?{shared}") for k in range(100)]
    rows += [(100, f"http://x.com/win?{shared}"), (101, f"http://x.com/news?{shared}"), (102, None)]
    found = by_id(urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string")), "page_id")
    assert len(found) == 103 and [found[k].verdict for k in (100, 101, 102)] == ["block", "allow", "allow"]


def test_mined_rules_equal_a_count_of_all_token_combinations(spark):
    random = Random(4)
    rows = []
    for k in range(400):
        keys = [j for j in range(10) if random.random() < 0.65]
        host = random.choice(["x.com", "bad.net" if {0, 1} <= {*keys} or {2, 3, 4} <= {*keys} else "good.net"])
        rows.append((k, f"http://{host}/?" + "&".join(f"k{j}" for j in keys) + "&both&same" * (5 in keys)))
    listed = [("block", "bad.net", "/"), ("allow", "good.net", "/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = by_id(urls.filter_urls(pages, rules=listed, min_confidence=0.7, min_rows=10), "page_id")
    tokens = {k: sorted({*re.findall("[a-z0-9]+", url)}) for k, url in rows}
    backed, held = Counter(), Counter()
    for k, url in rows:
        if "x.com" not in url:
            for size in range(1, len(tokens[k]) + 1):
                for needs in combinations(tokens[k], size):
                    held[needs] += 1
                    backed[needs, "block" if "bad.net" in url else "allow"] += 1
    rules = [({*needs}, n / held[needs], n, verdict) for (needs, verdict), n in backed.items() if n >= 10 and n >= 0.7 * held[needs]]
    rules.sort(key=lambda rule: rule[1:], reverse=True)
    for k, url in rows:
        if "x.com" in url:
            best = next((rule for rule in rules if rule[0] <= {*tokens[k]}), (None, None, None, "allow"))
            assert (found[k].verdict, found[k].confidence) == (best[3], best[1]), url


def test_chat_round_trip_with_control_strings(spark):
    rows = [
        (1, 2, "assistant", "<|end|> \\ <\\|x|"), (1, 1, "user", "a<"), (1, 3, "assistant", None), (1, 3, "assistant", "|text|>$1"),
        (None, None, None, None), (2, 1, "ro<|le", ""),
    ]
    df = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = by_id(df.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")), "conv_id")
    assert [tuple(t) for t in found[1].turns] == [
        ("user", "a<"), ("assistant", "<|end|> \\ <\\|x|"), ("assistant", ""), ("assistant", "|text|>$1"),
    ]
    assert found[1].loss == "<|end|> \\ <\\|x||text|>$1"
    assert found[1].formatted.count("<|turn|>") == 2
    assert [tuple(t) for t in found[None].turns] == [("", "")] and [tuple(t) for t in found[2].turns] == [("ro<|le", "")]


def test_native_operators_run_no_python(spark, small):
    for job in (exact.document_copies, licenses.document_licenses):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
