"""License phrases, URL rules, chat digests, copies and archives against plain Python, on random rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from feedyard.llm import chat, exact, licenses, urls, warc
from tests.llm.brute import UPPER

SCHEMA = "doc_id long, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_texts(seed: int, parts: list[str], rows: int = 150) -> list[tuple[int, str | None]]:
    """Texts of random ``parts``, with repeated, empty, null and very long ones."""
    draw = random.Random(seed)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(rows)]
    return list(enumerate([*texts, *texts[:20], None, None, "", "".join(draw.choices(parts, k=40_000))]))


def test_license_phrases(spark):
    parts = ["Under", " the MIT ", "-license", " under the mit license", "cc", "_by ", "nc ", "CC BY NC", "apache license", " version 2", " é", ". ", "\n", " word "]
    rows = random_texts(1, parts)
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for key, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        places = []
        for phrase, label in licenses.PHRASES.items():
            own = phrase.split()
            places += [(k, label) for k in range(len(words) - len(own) + 1) if words[k] == own[0] and words[k : k + len(own)] == own]
        starts, row = [k for k, _ in places], found[key]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= row.score <= 1
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_copies(spark):
    rows = random_texts(2, ["a", "A", "É", "é", "\n"], rows=400)
    groups = defaultdict(list)
    for key, text in rows:
        groups[(text or "").translate(UPPER)].append(key)
    want = {key: (max(keys), len(keys), key == max(keys), sha(text)) for text, keys in groups.items() for key in keys}
    found = exact.with_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), keep="largest").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want and len(found) == len(rows)


def test_url_rules(spark):
    parts = ["http", "://", "Example.", "com", "net", "org", "/", "/de/", "/en/", "/fr/", "?", "#", "sub.", "example.net", "x"]
    rows = random_texts(3, parts, rows=600) + [(9000, "https://a.Example.com/de/x?y"), (9001, "u://example.net/en/"), (9002, "u://b.net"), (9003, "u://b.org/fr/")]
    listed = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r for r in urls.filter_urls(pages).collect()}
    assert len(found) == len(rows)
    for key, url in rows:
        _, mark, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if mark else ""
        path = re.match(r"[^?#]*", rest[len(host) :])[0] if mark else ""
        host = host.translate(UPPER)
        fits = [(len(h + p), h + p, verdict) for verdict, h, p in listed if ("." + host).endswith("." + h) and path.startswith(p)]
        row = found[key]
        assert (row.host, row.path, row.rule) == (host, path, max(fits)[1] if fits else None), url
        assert row.verdict == max(fits)[2] if fits else row.verdict in ("allow", "block")


def test_chat_digests(spark):
    draw = random.Random(4)
    parts = ["</turn>", "<|turn|>", "<|text|>", "<|part|>", "\\", "### Assistant: ", "&lt;", "é", "\n", " hello ", "<|", "|>"]
    talks = {c: [(draw.choice(["user", "assistant", "system"]), "".join(draw.choices(parts, k=draw.randint(0, 8))) or None) for _ in range(draw.randint(1, 9))] for c in range(80)}
    talks[80] = [("user", "hi"), *[("assistant", f"line {k}") for k in range(700)]]
    rows = [(c, k, role, text) for c, talk in talks.items() for k, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found.keys() == talks.keys()
    for key, talk in talks.items():
        learned = "".join(text or "" for role, text in talk if role == "assistant")
        want = (len(talk), sha("".join(f"{role}\n{text or ''}\n" for role, text in talk)), len(learned), sha(learned))
        assert (found[key].n_turns, found[key].turns_sha256, found[key].loss_chars, found[key].loss_sha256) == want


def test_archives(spark, scratch):
    rows = [(k, "http://x/\r\ny" if k % 2 else None, text) for k, text in random_texts(5, ["WARC/1.1\r\n", "\r\n\r\n", "é" * 200, "x" * 300], rows=300)]
    groups = defaultdict(list)
    for key, _, html in rows:
        groups[(html or "").encode()].append(key)
    want = {}
    for data, keys in groups.items():
        for key in keys:
            again = len(data) >= 1000 and key != max(keys)
            name = f"<urn:page:{max(keys)}>" if again else None
            want[f"<urn:page:{key}>"] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", name)
    path = f"{scratch}/plain-archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, records_per_file=70)
    found = warc.read_archives(spark, path).where("problem is null").collect()
    assert {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want and len(found) == len(rows)
