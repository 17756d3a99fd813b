"""Benchmark decontamination: find test items that stand in texts with a few characters changed.

An item with room for ``k`` edits is split into ``k + 1`` pieces.  Wherever the item occurs with at most
``k`` edits, one piece is unchanged, so it is enough to look for exact pieces (all at once, with an
Aho-Corasick automaton) and to measure the edit distance around each hit (Myers' bit-parallel algorithm).
Short items would be found by chance with edits or inside words, so they count only unchanged, as whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.arrays import keep_rows
from feedyard.sources.tables import read_table


def plain(text: str | None) -> str:
    """Lower-cased text with single spaces, in which items and texts are compared."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where the first such part ends."""
    size, places = len(item), {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = size, 0
    for end, char in enumerate(text, 1):
        same = places.get(char, 0)
        vertical = same | down
        level = ((same & up) + up ^ up) | same
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        best = min(best, (distance, end))
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return not any(0 < k < len(text) and text[k - 1].isalnum() and text[k].isalnum() for k in (start, end))


class Finder:
    """Finds ``items`` (id, text) in texts, each with up to ``errors`` edits per character.

    Items under ``least`` characters are found only unchanged and as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], errors: float, least: int = 0):
        self.least = least
        self.items = [(number, text, int(len(text) * errors) if len(text) >= least else 0) for number, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((k, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item id, distance, end in the text) of the best match of each item that occurs."""
        if not len(self.pieces):
            return
        starts: dict[int, set[int]] = {}
        for last, places in self.pieces.iter(text):
            for k, end in places:
                start, size = last + 1 - end, len(self.items[k][1])
                if size >= self.least or whole_words(text, start, start + size):
                    starts.setdefault(k, set()).add(start)
        for k, found in starts.items():
            number, item, edits = self.items[k]
            best, searched = (edits + 1, 0), -1
            for start in sorted(found):
                # Hits of one occurrence differ by a few edits: a window that was searched covers them.
                if start > searched:
                    begin = max(0, start - edits)
                    searched = start + edits
                    distance, end = best_match(item, text[begin : start + len(item) + 2 * edits])
                    best = min(best, (distance, begin + end))
                if not best[0]:
                    break
            if best[0] <= edits:
                yield number, *best


def _finders(
    docs: DataFrame, benchmark: DataFrame, item_col: str, text_col: str, errors: float, least: int, short: bool, block: int
) -> list[Callable[[], Finder]]:
    """One finder for each ``block`` of items, built once in each Python worker that uses it."""
    context, finders, items = docs.sparkSession.sparkContext, [], []

    def add(items: list[tuple[int, str]]) -> None:
        shared, built = context.broadcast(items), []
        finders.append(lambda: built[0] if built else built.append(Finder(shared.value, errors, least)) or built[0])

    for row in benchmark.select(item_col, text_col).distinct().toLocalIterator():
        if len(text := plain(row[1])) >= (1 if short else least):
            items.append((row[0], text))
        if len(items) == block:
            add(items)
            items = []
    if items:
        add(items)
    return finders


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    errors: float = 0.05,
    least: int = 30,
    short: bool = False,
    block: int = 20_000,
) -> DataFrame:
    """Each text and benchmark item that occurs in it: the two ids, ``distance`` (edits) and ``end``.

    ``errors`` is the number of edits allowed per character of an item.  Case and white space do not count;
    ``end`` is where the match ends in the text with single spaces.  Items under ``least`` characters occur
    by chance: they are left out or, with ``short``, found where they stand unchanged as whole words.  Items
    are broadcast in blocks of ``block``; each block reads the texts once.  Null and empty texts hold no item;
    rows repeated in ``docs`` are reported again.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = dict(texts.dtypes)["id"], dict(benchmark.dtypes)[item_col]
    schema = f"id {kinds[0]}, item {kinds[1]}, distance int, end bigint"

    def search(finder: Callable[[], Finder]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(k, *hit) for k, text in enumerate(batch["text"]) for hit in finder().find(plain(text.as_py()))]
                if found:
                    rows, items, distances, ends = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array(rows)), pa.array(items), pa.array(distances, pa.int32()), pa.array(ends, pa.int64())],
                        ["id", "item", "distance", "end"],
                    )

        return work

    found = docs.sparkSession.createDataFrame([], schema)
    for finder in _finders(docs, benchmark, item_col, item_text_col, errors, least, short, block):
        found = found.unionByName(texts.mapInArrow(search(finder), schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    errors: float = 0.05,
    least: int = 30,
    short: bool = False,
    block: int = 20_000,
) -> DataFrame:
    """``docs`` without the texts in which ``find_leaks`` finds an item."""
    for finder in _finders(docs, benchmark, item_col, item_text_col, errors, least, short, block):

        def clean(batch: pa.RecordBatch, finder: Callable[[], Finder] = finder) -> np.ndarray:
            return np.array([next(finder().find(plain(text.as_py())), None) is None for text in batch[text_col]], bool)

        docs = keep_rows(docs, clean)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), short=True)
