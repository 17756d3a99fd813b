"""Hashing the words of many texts at once, on NumPy arrays made from Arrow text columns.

Texts are taken in blocks of 256 kilobytes, which fit in a processor cache; memory depends on the longest text,
not on the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 18
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)  # odd, so that powers have inverses
_powers: dict[str, np.ndarray] = {}


def byte_table(chars: bytes) -> np.ndarray:
    """A truth value for each byte: whether it is one of ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: White space, and everything that is neither an ASCII letter or digit nor part of a non-ASCII character.
WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")
PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """Powers of the base of text hashes, modulo 2**64, from 0 on."""
    key = "inverse" if inverse else "plain"
    if len(_powers.get(key, ())) < count:
        step = np.uint64(pow(int(_STEP), -1, 1 << 64)) if inverse else _STEP
        found = np.full(max(count, BLOCK_BYTES + 1), step)
        found[0] = 1
        _powers[key] = np.cumprod(found)
        if count > 32 * BLOCK_BYTES:
            return _powers.pop(key)[:count]  # for one very long text; not kept
    return _powers[key][:count]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column in blocks: the first row, all bytes, and where each text starts in them, plus the end."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; no word reaches beyond its text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separators[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for the bytes of each span, A-Z lower-cased."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * powers(len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(len(data), inverse=True)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, A-Z lower-cased, and the number of words before each text, plus the total."""
    starts, ends = word_spans(data, offsets, separators)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, A-Z lower-cased, each followed by one space, and where each word starts in them."""
    lengths = ends - starts
    firsts = np.concatenate([[0], np.cumsum(lengths + 1)])
    spaced = np.full(firsts[-1], 32, np.uint8)
    steps = np.arange(lengths.sum())
    shift = np.repeat(starts - (firsts[:-1] - np.arange(len(starts))), lengths)
    spaced[steps + np.repeat(np.arange(len(starts)), lengths)] = LOWER[data[steps + shift]]
    return spaced, firsts


def joined_hashes(hashes: np.ndarray, starts: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Hash, for each start, the words at ``start + step`` in the order of ``steps``."""
    total = np.full(len(starts), len(steps), np.uint64)
    for step in steps:
        total = total * _BASE + hashes[starts + step]
    return mixed(total)


def run_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``length`` words start within one text, and the number of the text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.arange(len(text))
    whole = starts + length <= bounds[1:][text]
    return starts[whole], text[whole]


def keep_rows(rows: DataFrame, decide: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows for which ``decide`` is true, in their columns, without moving any of them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(batch), pa.bool_()))

    return rows.mapInArrow(work, rows.schema)
