"""Near duplicates, repeats, toxicity, leaks, tokens and archives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest
import tiktoken

import corpus_pipeline
from feedyard.llm import benchmarks, bpe, near, repeats, toxicity, warc
from tests.llm import brute

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near copies, shared passages, and odd ones."""
    pick = random.Random(5)
    words = lambda n: [pick.choice(("alpha", "Beta", "gamma", "déjà", "x", "omega")) + str(pick.randrange(40)) for _ in range(n)]
    passage, rows = words(45), []
    for _ in range(12):
        base = words(pick.randrange(30, 90))
        rows.append(" ".join(base))
        for _ in range(pick.randrange(4)):
            copy = list(base)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(len(copy))] = "changed"
            rows.append("\n".join(copy))
    rows += [" ".join(words(20) + passage + words(pick.randrange(60))) for _ in range(9)]
    rows += [None, "", " \t", "One two", "one  TWO", "a b c d e", "z" * 3000, rows[0]]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


@pytest.mark.parametrize("options", [{}, {"region_size": 3, "common_from": 3}])
def test_near_duplicates_match_all_pairs(spark, texts, options):
    found = near.near_duplicates(spark.createDataFrame(texts, DOCS).repartition(3), **options)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute.near_classes(texts)


def test_one_near_duplicate_of_each_class_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, "c") for i, t in texts], f"{DOCS}, component_id string")
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, first) in brute.near_classes(texts).items() if i == first}


def test_smallest_id_names_a_class_beside_null_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(None, text), (5, f"{text} x"), (6, text), (None, "alone")], DOCS)
    assert sorted((r.doc_id or 0, r.component_id) for r in near.near_duplicates(docs).where("n_shingles > 1").collect()) == [(0, 5), (5, 5), (6, 5)]
    named = docs.selectExpr("doc_id", "text", "'mine' as _row")
    assert [tuple(r) for r in near.drop_near_duplicates(named).where("text <> 'alone'").collect()] == [(5, f"{text} x", "mine")]


def test_near_duplicates_are_dropped_by_row_where_ids_are_null_or_repeat(spark):
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in ("a", "b", "c", "d"))
    rows = [
        (1, one), (2, one + " x"), (2, two),  # only one of the texts with id 2 is a near copy
        (None, three), (None, three + " x"), (None, one + " y"),
        (5, four), (5, four + " x"), (5, four), (None, four + " y"),
        (None, None), (None, None),
    ]
    kept = near.drop_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in kept) == [(0, "-"), (0, "-"), (0, "c"), (1, "a"), (2, "b"), (5, "d")]


def test_repeats_match_a_count_of_all_windows(spark, texts):
    found = repeats.remove_repeats(spark.createDataFrame(texts, DOCS).repartition(3), length=60, anchor=20)
    assert {r.doc_id: (bytes(r.kept), len(r.spans)) for r in found.collect()} == brute.without_repeats(texts, 60)


def test_first_copies_stay_where_asked(spark, texts):
    shared = "a passage made up for this test, which stands in several texts and is longer than sixty bytes; "
    more = [(-1, "first " + shared * 3 + "end"), (90_001, shared), (90_002, "x" + shared + "y" + shared[:70]), (90_003, "z" * 500), (90_004, None)]
    rows = [*texts, *more]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(3), length=60, anchor=20, keep_first=True)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == brute.without_later_copies(rows, 60)


def test_one_of_equal_rows_keeps_its_text(spark):
    text = "".join(map(str, range(200)))[:300]  # made up, without repeats
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (None, None), (3, "short")], DOCS)
    found = repeats.remove_repeats(rows, length=60, anchor=20, keep_first=True).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, 0), (0, 0), (3, 5), (7, 0), (7, 300)]
    assert repeats.remove_repeats(rows.limit(0), keep_first=True).count() == 0


def test_toxicity_learns_words_and_scores_every_row(spark):
    pick = random.Random(1)
    rows = []
    for k in range(600):
        words = [f"word{pick.randrange(300)}" for _ in range(30)]
        if k % 4 == 0:
            words[pick.randrange(30)] = "nasty"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows + [(600, None), (601, ""), (601, "")], DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(400, None)], "doc_id long, toxic int")
    learning = toxicity.Learning(l1=2.0)
    weights = toxicity.fit_toxicity(docs, labels, learning=learning)
    scores = [(r.doc_id, r.score) for r in toxicity.score_toxicity(docs, weights).collect()]
    assert len(scores) == 603 and all(0 <= s <= 1 for _, s in scores)
    held_out = [(s >= 0.3) == (k % 4 == 0) for k, s in scores if 400 <= k < 600]
    assert sum(held_out) / len(held_out) > 0.95
    assert toxicity.drop_toxic(docs, weights).columns == docs.columns
    assert toxicity.fit_toxicity(docs, labels.limit(0)) == {}


def test_leaks_are_found_with_edits_and_clean_texts_stay(spark):
    item = "which of the following rivers flows through the old town before it reaches the sea at last"
    changed = item.replace("rivers", "riverz").replace("the sea", "a sea")
    rows = [(1, f"Intro.\n{item.upper()}? yes"), (2, changed), (3, item[: len(item) // 2]), (4, None), (5, ""), (6, "x " * 9000 + item)]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "the"), (7, item)], "item_id long, text string")
    found = benchmarks.find_leaks(docs, items, errors=0.06)
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found.collect()) == [(1, 7, 0), (2, 7, 4), (6, 7, 0)]
    assert [r.doc_id for r in benchmarks.drop_leaks(docs, items, errors=0.06).orderBy("doc_id").collect()] == [3, 4, 5]
    assert benchmarks.find_leaks(docs, items.limit(0)).isEmpty()


def test_short_items_are_found_unchanged_as_whole_words(spark, scratch):
    rows = [(1, "So: What is  a quark? Well"), (2, "what is a quarks"), (3, "what is a quart"), (4, "what is a quark"), (5, None)]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(7, "What is a quark"), (8, ""), (9, None)], "item_id long, text string")
    root = os.path.join(scratch, "short-items")
    docs.write.parquet(f"{root}/documents.parquet")
    items.write.parquet(f"{root}/benchmark.parquet")
    assert sorted(tuple(r) for r in benchmarks.document_leaks(spark, root).collect()) == [(1, 7, 0, 19), (4, 7, 0, 15)]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, root).collect()) == [2, 3, 5]


def test_bit_parallel_distance_equals_the_table():
    pick = random.Random(2)
    for _ in range(300):
        item, text = ("".join(pick.choice("abc") for _ in range(pick.randrange(low, 70))) for low in (1, 0))
        assert benchmarks.best_match(item, text)[0] == brute.edit_distance_within(item, text)


def test_tokens_equal_the_public_library_and_decode_back(spark, ranks, texts):
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    odd = ["".join(pick.choice("aeth '’éñ漢😀\n\t12_-") for _ in range(pick.randrange(40))) for _ in range(300)]
    rows = [*texts, *enumerate(odd, 1000), (2000, "<|endoftext|> it's")]
    encoded = bpe.encode_texts(spark.createDataFrame([(i, t, "x") for i, t in rows], f"{DOCS}, decoded string"), ranks)
    found = {r.doc_id: r for r in bpe.decode_texts(encoded, ranks).collect()}
    for number, text in rows:
        assert found[number].tokens == library.encode_ordinary(text or "")
        assert found[number].decoded == (text or "")


def test_decoder_waits_for_the_rest_of_a_character(ranks):
    decoder, ids = bpe.Decoder(ranks), [ranks[bytes([b])] for b in "é漢".encode()]
    assert [decoder.feed([i]) for i in ids] == ["", "é", "", "", "漢"]


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://c/\r\nX: y", "short"), (4, "d", "short"), (5, "e", None), (6, "f", "WARC/1.1\r\n" * 5)]
    path = os.path.join(scratch, "archives-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == 6 and all(r.problem is None for r in found.values())
    assert (found["<urn:page:1>"].record_type, found["<urn:page:1>"].refers_to) == ("revisit", "<urn:page:2>")
    assert found["<urn:page:1>"].payload_bytes == len(long.encode())
    assert bytes(found["<urn:page:2>"].payload).decode() == long and bytes(found["<urn:page:6>"].payload).decode() == rows[5][2]


def record(text: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)


def test_reader_recovers_after_damage():
    """Cut and overwritten archives, damaged on purpose."""
    good = [record(b"one"), record(b"two"), record(b"three")]
    cut = good[0] + good[1][:-9] + good[2]
    rows = list(warc.salvage(cut))
    assert [bytes(r["payload"]) for r in rows if "payload" in r] == [b"one", b"three"]
    gap = next(r for r in rows if "problem" in r)
    assert (gap["position"], gap["length"]) == (len(good[0]), len(good[1]) - 9)
    members = [gzip.compress(r) for r in good]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF
    rows = list(warc.salvage(members[0] + bytes(broken) + members[2] + b"rubbish"))
    assert [bytes(r["payload"]) for r in rows if "payload" in r] == [b"one", b"three"]
    assert sum(r["length"] for r in rows) == len(members[0] + members[1] + members[2]) + 7
    assert list(warc.salvage(b"")) == []


def test_reader_recovers_records_inside_a_damaged_member():
    """Archives compressed as one member, damaged on purpose."""
    payloads = lambda data: [bytes(r["payload"]) for r in warc.salvage(data) if "payload" in r]
    good = [record(b"one"), record(b"two"), record(b"three")]
    packed = gzip.compress(good[0] + good[1][:-9] + good[2])
    assert payloads(packed + gzip.compress(good[1])) == [b"one", b"three", b"two"]
    assert sum("problem" in r for r in warc.salvage(packed)) == 1

    noise = [random.Random(k).randbytes(30_000).hex().encode() for k in range(4)]
    digests = [b"WARC-Payload-Digest: sha1:%s\r\nContent-Length" % hashlib.sha1(n).hexdigest().encode() for n in noise]
    packed = gzip.compress(b"".join(record(n).replace(b"Content-Length", d, 1) for n, d in zip(noise, digests, strict=True)))
    assert payloads(packed[: len(packed) * 5 // 8]) == noise[:2]
    assert payloads(packed[: len(packed) * 5 // 8] + gzip.compress(good[0])) == [*noise[:2], b"one"]
    wrong = bytearray(packed)
    wrong[len(packed) * 5 // 8] ^= 0xFF
    found = payloads(bytes(wrong))
    assert found[:2] == noise[:2] and set(found) <= set(noise)
    unproven = bytearray(gzip.compress(b"".join(map(record, noise))))
    unproven[-8] ^= 0xFF
    assert payloads(bytes(unproven)) == []
