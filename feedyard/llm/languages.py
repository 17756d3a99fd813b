"""Language identification with hyperdimensional profiles.

Every letter stands for a random vector of plus and minus ones.  A run of three letters is bound into one
vector by shifting the letters' vectors by their place and multiplying them; a text is the sum of its runs,
and a language the sum of its texts, each at length one.  A text belongs to the language whose profile
points most nearly in its direction.  New languages or texts only add to the sums, and profiles keep their
size however much text they have seen.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.arrays import mixed, text_blocks
from feedyard.sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 1024
_SPACE = 32
#: Runs of letters, texts and different runs that are taken at once, to bound memory.
_RUNS, _TEXTS, _KINDS = 1 << 18, 256, 4096
#: Profiles are summed as whole numbers of this fraction, so that the order of summing does not matter.
_UNIT = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else _SPACE for c in chars], np.uint32)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A random vector of plus and minus ones for each letter, the same in every process."""
    blocks = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mixed(mixed(letters.astype(np.uint64)[:, None] + np.uint64(1)) + blocks)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """Bind the letters of each run: shift each by its distance from the end, then multiply."""
    letters, place = np.unique(runs, return_inverse=True)
    vectors, place = letter_vectors(letters), place.reshape(runs.shape)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    return (first[place[:, 0]] * second[place[:, 1]] * vectors[place[:, 2]]).astype(np.float32)


def _bundled(runs: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Sum the vectors of all runs for each of ``count`` texts."""
    code = (runs[:, 0].astype(np.uint64) << np.uint64(42)) | (runs[:, 1].astype(np.uint64) << np.uint64(21)) | runs[:, 2]
    order = np.argsort(code)
    kind = np.cumsum(np.diff(code[order], prepend=code[order[:1]]) != 0)
    total = np.zeros((count, DIMENSIONS), np.float32)
    for low in range(0, int(kind[-1]) + 1 if len(kind) else 0, _KINDS):
        a, b = np.searchsorted(kind, (low, low + _KINDS))
        width = int(kind[b - 1]) + 1 - low
        times = np.bincount(text[order[a:b]] * width + kind[a:b] - low, minlength=count * width)
        firsts = a + np.flatnonzero(np.diff(kind[a:b], prepend=-1))
        total += times.reshape(count, width).astype(np.float32) @ run_vectors(runs[order[firsts]])
    return total


def text_vectors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For groups of texts the number of the first and one vector each; zeros for a text without letters.

    Texts have to begin and end with a space.
    """
    for first, data, offsets in text_blocks(texts):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        letters = _letters()[points]
        kept = letters != _SPACE
        kept[1:] |= letters[:-1] != _SPACE
        kept[starts[:-1]] = True
        kept = np.flatnonzero(kept)
        letters, starts = letters[kept], np.searchsorted(kept, starts)
        for low in range(0, len(offsets) - 1, _TEXTS):
            bounds = starts[low : low + _TEXTS + 1]
            total = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
            for at in range(bounds[0], bounds[-1], _RUNS):
                begin = np.arange(at, min(at + _RUNS, bounds[-1] - 2))
                text = np.searchsorted(bounds, begin, "right") - 1
                whole = begin + 2 < bounds[1:][text]
                begin, text = begin[whole], text[whole]
                if len(begin):
                    total += _bundled(letters[begin[:, None] + np.arange(3)], text, len(total))
            yield first + low, total


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _padded(text: str | Column) -> Column:
    """The text between spaces, with broken characters replaced."""
    text = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(" "), F.make_valid_utf8(F.coalesce(text, F.lit(""))), F.lit(" "))


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = 4000
) -> dict[str, np.ndarray]:
    """A profile for each language named in ``lang_col``.

    At most ``max_rows`` texts are read, chosen by a hash of their id and dealt evenly among languages, so
    that rare ones have theirs.  Rows without id or language are left out; texts without letters add
    nothing.  Without any labelled row there are no profiles.
    """
    ids = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("id is not null and lang is not null")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = (
        ids.withColumn("turn", turn).where(F.col("turn") <= max_rows)
        .orderBy("turn", F.xxhash64("id", "lang"), "id").limit(max_rows).select("id", "lang").distinct()
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), _padded(text_col).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, vectors in text_vectors(batch["text"]):
                steps, own = np.rint(_unit(vectors) * _UNIT).astype(np.int64), langs[first : first + len(vectors)]
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + steps[own == lang].sum(axis=0)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)],
                ["lang", "place", "value"],
            )

    sums = texts.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text").mapInArrow(profile, "lang string, place int, value long")
    found = sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile")
    )
    profiles = {r["lang"]: np.array([v for _, v in r["profile"]], float) for r in found.orderBy("lang").collect()}
    return {lang: vector / norm for lang, vector in profiles.items() if (norm := np.linalg.norm(vector))}


def detect_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (cosine with the profile, at least 0) of each row of ``docs``.

    Texts that are null or without letters are ``und`` with score 0, and so are all where no profile is
    given.  Of equally near languages the first by name counts.
    """
    names = sorted(profiles)
    shared = docs.sparkSession.sparkContext.broadcast(np.array([profiles[n] for n in names], np.float32).reshape(-1, DIMENSIONS))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for first, vectors in text_vectors(batch["text"]) if names else ():
                cosines = _unit(vectors) @ shared.value.T
                rows, some = slice(first, first + len(vectors)), vectors.any(axis=1)
                best[rows] = np.where(some, cosines.argmax(axis=1), -1)
                score[rows] = np.where(some, np.clip(cosines.max(axis=1), 0, 1), 0)
            langs = pa.array([*names, UNKNOWN]).take(pa.array(best % (len(names) + 1)))
            yield pa.RecordBatch.from_arrays([batch["id"], langs, pa.array(score)], ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), _padded(text_col).alias("text"))
    found = texts.mapInArrow(work, f"id {dict(texts.dtypes)['id']}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles that never saw the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents")
    profiles = learn_languages(docs.where(~held_out))
    return detect_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
