"""Phrase mining after Toivonen: a sample proposes phrases, a pass over all texts counts them and their border.

Every part of a frequent phrase is frequent.  So the pass counts those phrases whose parts, one word shorter
at either end, are both proposed: the proposed phrases and their negative border.  If a phrase of the border
turns out frequent, longer ones may have been missed.  Then an expansion pass counts it and everything that
can be built from such phrases, up to full length at once, which closes the result whatever the sample held.

Proposed phrases are kept as a bit table of fixed size.  Phrases that share a bit are counted needlessly at
worst, never missed.  Only proposed phrases travel as text in the first pass; the border, which is far
larger, is counted by short keys, and what is frequent there is counted again by its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.arrays import byte_table, mixed, span_hashes, spaced_words, text_blocks, word_spans
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder
from feedyard.sources.tables import read_table

LONGEST = 4
_ENDS = byte_table(b".,;:!?\n\x0b\x0c\r")
_BETWEEN = _ENDS | byte_table(b" \t")
#: Bits of the table of proposed phrases, as a power of two: 8 megabytes.
_BITS = 26
_FLUSH_BYTES = 1 << 22
#: An item is the start of a phrase's key; language, line end and phrase follow where the phrase was proposed.  Keys that
#: start alike are counted together, which can only bring up more phrases to count by their text.
_ITEMS = "item binary, count long"
_KEY_BYTES = 5


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - _BITS)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_keys(
    hashes: np.ndarray, joined: np.ndarray, salts: np.ndarray, extends: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By length: first words and keys of phrases, and which of them ``extends`` lets be part of longer ones.

    A phrase comes up if both its parts, one word shorter, may be extended.  ``hashes`` and ``salts`` have a
    value for each word, ``joined`` says whether the next word continues the phrase.
    """
    first, mark = np.arange(len(hashes)), np.zeros(len(hashes) + 1, bool)
    key = mixed(hashes ^ salts)
    for length in range(1, LONGEST + 1):
        own = extends(first, key)
        yield length, first, key, own
        mark[:] = False
        mark[first] = own
        both = own & mark[first + 1] & joined[first + length - 1]
        first = first[both]
        key = mixed(key[both] * np.uint64(2 * length + 1) + hashes[np.minimum(first + length, len(hashes) - 1)])


class _Settled:
    """Tells, length by length, which phrases of a block the first pass left open."""

    def __init__(self, proposed: np.ndarray, frequent: np.ndarray, words: int) -> None:
        self.proposed, self.frequent, self.parts = proposed, frequent, np.ones(words + 1, bool)
        self.open = self.parts

    def __call__(self, first: np.ndarray, key: np.ndarray) -> np.ndarray:
        counted, proposed = self.parts[first] & self.parts[first + 1], _has(self.proposed, key)
        self.parts = np.zeros(len(self.parts), bool)
        self.parts[first] = counted & proposed
        extends = ~counted | _has(self.frequent, key)
        self.open = extends & ~(counted & proposed)
        return extends


class _Words:
    """The words of some blocks of text, and the phrases found among them."""

    def __init__(self) -> None:
        self.size, self.count, self.bytes = 0, 0, 0
        self.bodies: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.texts: list[np.ndarray] = []
        self.keys: list[np.ndarray] = []
        self.phrases: list[np.ndarray] = []

    def add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> None:
        spaced, begins = spaced_words(data, starts, ends)
        self.bodies.append(spaced)
        self.places.append(begins[:-1] + self.bytes)
        self.texts.append(text.astype(np.int32))
        self.size, self.count, self.bytes = self.size + len(data), self.count + len(starts), self.bytes + len(spaced)

    def summed(self, langs: list[bytes]) -> Iterator[pa.RecordBatch]:
        """One row for each different phrase; those of length 0 have a key only."""
        keys, index, count = np.unique(np.concatenate(self.keys), return_index=True, return_counts=True)
        first, length = np.divmod(np.concatenate(self.phrases)[index], LONGEST + 1)
        bare, raw = length == 0, keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        ends = np.arange(0, _KEY_BYTES * int(bare.sum()) + 1, _KEY_BYTES, dtype=np.int32)
        border = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(raw[bare].tobytes())])
        yield _items(border, count[bare])
        first, length = first[~bare], length[~bare]
        places, body = np.concatenate([*self.places, [self.bytes]]), np.concatenate(self.bodies).tobytes()
        parts = (keys[~bare].tolist(), np.concatenate(self.texts)[first].tolist(), places[first].tolist(), (places[first + length] - 1).tolist())
        yield _items([key.to_bytes(8)[:_KEY_BYTES] + langs[text] + body[a:b] for key, text, a, b in zip(*parts, strict=True)], count[~bare])


def _items(items: pa.Array | list[bytes], count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(items, pa.binary()), pa.array(count)], ["item", "count"])


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of texts: its bytes, then for each word start, end, hash, row, salt, and whether the next one follows on."""
    salts = batch["salt"].to_numpy().view(np.uint64)
    for row, data, offsets in text_blocks(batch["text"]):
        starts, ends = word_spans(data, offsets, _BETWEEN)
        if len(starts):
            text = row + np.searchsorted(offsets, starts, "right") - 1
            piece = np.cumsum(_ENDS[data])[starts]
            joined = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)
            yield data, starts, ends, span_hashes(data, starts, ends), text, salts[text], joined


def _counter(proposed: Broadcast, frequent: Broadcast | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the ``proposed`` phrases and their border; or, given what proved ``frequent``, what this left open."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, totals = _Words(), np.zeros(len(batch), np.int64)
            langs = [f"{lang}\n".encode() for lang in batch["lang"].to_pylist()]
            for data, starts, ends, hashes, text, salts, joined in _words(batch):
                totals += np.bincount(text, minlength=len(batch))
                settled = frequent and _Settled(proposed.value, frequent.value, len(hashes))
                extends = settled or (lambda _, key: _has(proposed.value, key))
                for length, first, key, named in phrase_keys(hashes, joined, salts, extends):
                    if settled:
                        first, key, named = first[settled.open], key[settled.open], True
                    words.keys.append(key)
                    words.phrases.append((first + words.count) * (LONGEST + 1) + np.where(named, length, 0))
                words.add(data, starts, ends, text)
                if words.size > _FLUSH_BYTES:
                    yield from words.summed(langs)
                    words = _Words()
            if words.count:
                yield from words.summed(langs)
            if not frequent:
                yield _items([bytes(_KEY_BYTES) + lang for lang in langs], totals)  # the empty phrase stands for all words

    return work


def _sampled_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The starts of the keys of all phrases, with their counts."""
    for batch in batches:
        for _, _, _, hashes, _, salts, joined in _words(batch):
            every = phrase_keys(hashes, joined, salts, lambda _, key: np.ones(len(key), bool))
            different, count = np.unique(np.concatenate([key for _, _, key, _ in every]) >> np.uint64(64 - 8 * _KEY_BYTES), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(count)], ["key", "count"])


def _bit_table(keys: DataFrame) -> np.ndarray:
    """The bits of ``place``, the leading bits of a key, collected as at most a million words of 64 bits."""
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = keys.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def count_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30, sample: float = 0.1
) -> tuple[DataFrame, str]:
    """All phrases of up to four words that occur ``min_count`` times or more in a language.

    Returns a table (``lang``, ``length``, ``phrase``, ``count``) and the folder that it reads.  Its rows of length 0
    hold the number of all words of a language.  ``sample`` is the share of rows that propose phrases; it
    changes the work, never the result.
    """
    spark = docs.sparkSession
    lang = F.coalesce(lang_col, F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.coalesce(text_col, F.lit("")).alias("text"))
    # The place counts too, so that copies of one text are drawn in proportion.
    drawn = rows.where(F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1000)) < int(sample * 1000))
    seen = drawn.select("salt", "text").mapInArrow(_sampled_keys, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    least, out = max(2, int(sample * min_count / 2)), fresh_dir(spark, "phrases")
    proposed = _bit_table(seen.where(F.col("count") >= least).select(F.shiftright("key", 8 * _KEY_BYTES - _BITS).alias("place")))

    has_text = F.octet_length("item") > _KEY_BYTES

    def passed(name: str, *tables: np.ndarray) -> DataFrame:
        shared = [spark.sparkContext.broadcast(table) for table in tables]
        found = rows.mapInArrow(_counter(*shared), _ITEMS).groupBy("item").agg(F.sum("count").alias("count"))
        found.where((F.col("count") >= min_count) | (has_text & F.expr("endswith(item, X'0A')"))).write.parquet(f"{out}/{name}")
        return spark.read.schema(_ITEMS).parquet(f"{out}/{name}")

    found = passed("proposed", proposed)
    place = F.shiftright(F.conv(F.hex(F.substring("item", 1, 4)), 16, 10).cast("long"), 32 - _BITS)
    frequent = proposed | _bit_table(found.where(~has_text).select(place.alias("place")))
    if not np.array_equal(frequent, proposed):
        found = found.unionByName(passed("expanded", proposed, frequent))
    text = F.decode(F.expr(f"substring(item, {_KEY_BYTES + 1})"), "utf-8")
    named = found.where(has_text).select(text.alias("text"), F.substring_index(text, "\n", -1).alias("phrase"), "count")
    return named.select(
        F.expr("left(text, length(text) - length(phrase) - 1)").alias("lang"),
        F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("length"), "phrase", "count",
    ), out


def _cuts(phrase: str) -> Column:
    """Each way to cut a phrase in two, as (words in the first part, first part, rest)."""
    words = F.split(phrase, " ")

    def cut(k: Column) -> Column:
        first = F.array_join(F.slice(words, F.lit(1), k), " ")
        rest = F.array_join(F.slice(words, k + 1, F.size(words) - k), " ")
        return F.struct(k.alias("k"), first.alias("first"), rest.alias("rest"))

    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = 30,
    absorbed: int = 80,
    top: int = 2000,
    sample: float = 0.1,
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most.

    Words are what stands between spaces and tabs, A-Z lower-cased; no phrase reaches over one of ``.,;:!?``
    or a line end.  A phrase that occurs ``a`` times, and whose parts occur ``l`` and ``r`` times, scores
    ``floor(2000000 * a / (l + r))`` at its weakest cut.  It is left out where ``absorbed`` percent of its places
    or more lie in one longer frequent phrase.  Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.

    A null language is called ``und``; null texts have no words, and repeated rows count each time.
    """
    spark = docs.sparkSession
    counts, folder = count_phrases(docs, text_col, lang_col, min_count, sample)
    words = counts.where("length = 0").select("lang", F.col("count").alias("n"))
    known = counts.where(F.col("length").between(1, LONGEST - 1)).select("lang", "phrase", "count")
    found = counts.where("length > 1").select("lang", "length", "phrase", F.col("count").alias("a"))
    scored = (
        found.select("lang", "phrase", "a", F.inline(_cuts("phrase")))
        .join(known.toDF("lang", "first", "l"), ["lang", "first"])
        .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(2000000 as decimal(7, 0)) * a) div (l + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    shorter = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: F.array_join(F.slice(F.split("phrase", " "), start, size), " ")
    )))
    longer = found.where("length > 2").select("lang", "a", F.explode(F.array_distinct(shorter)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where((F.col("longer").isNull()) | (F.expr(f"longer * 100 < a * {absorbed}")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = (
        kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    out = fresh_dir(spark, "top-phrases")
    ranked.write.parquet(out)
    remove_working_folder(spark, folder)
    return spark.read.schema(ranked.schema).parquet(out)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that each language's documents use as fixed expressions."""
    return mine_phrases(read_table(spark, root, "documents"))
