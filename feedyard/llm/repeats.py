"""Repeated passages: remove every byte that lies in a long string which also stands somewhere else, or only later copies.

Suffixes can only be sorted where they meet, so the texts are first cut in overlapping strings that bring
equal passages together.  Each 200-byte window belongs to its anchor, the 32 bytes in it with the smallest
hash; equal windows have equal anchors.  Neighbouring windows with one anchor form a run.

* Runs with an anchor that occurs once hold nothing that is repeated.  This settles most texts.
* Runs that are equal as a whole are repeated from end to end.
* Other runs with a common anchor are compared by a suffix array of their bytes: a window is repeated when the
  neighbour before or after it in suffix order has a longest common prefix of the window's length or more.
  To keep first copies, those neighbours count instead that stand earlier in the texts: the longest previous factor.

Anchors and runs are told apart by 64-bit hashes, each run by both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.arrays import BYTE_VALUES, mixed, powers, text_blocks
from feedyard.llm.columns import join_group_facts, with_row_keys
from feedyard.llm.components import _stored
from feedyard.sources.tables import read_table

LENGTH = 200
ANCHOR = 32


def text_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut a block of texts in runs: anchor hash, run hash, number of the text, first window in it, windows."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    inverse = powers(len(data), inverse=True)
    hashes = mixed((sums[anchor:] - sums[:-anchor]) * inverse[: len(data) - anchor + 1])
    # The low bits hold the place, so that the least value is also the first of equal ones.
    bits = np.uint64(int(len(data)).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, done = length - anchor + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    whole = np.arange(len(place)) + length <= offsets[1:][text]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    run = mixed((sums[last + length] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return hashes[place[first]], run, text[first], first - offsets[text[first]], last - first + 1


def earlier_matches(positions: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For suffixes in suffix order, whether their longest previous factor reaches the length that ``groups`` share.

    That factor is the longer of the common prefixes with two suffixes: the nearest before and the nearest after
    in suffix order that have a smaller position.  It reaches the length if either lies in the same group.
    """
    # Shifted by group, a running minimum starts anew in each.
    shift = groups * (int(positions.max(initial=0)) + 1)
    before, after = positions - shift, positions + shift
    return (np.minimum.accumulate(before) < before) | (np.minimum.accumulate(after[::-1])[::-1] < after)


def repeated_windows(strings: list[bytes], length: int, keep_first: bool = False) -> list[np.ndarray]:
    """For each string, which of its windows of ``length`` bytes stand anywhere else in ``strings``, or with ``keep_first`` earlier.

    Sorts all suffixes by their first 8 bytes, then by as many of these places in a row as fit in 64 bits, and so
    on up to ``length`` bytes; two that stay equal to the end are neighbours with a common prefix of ``length`` or more.
    """
    data = np.frombuffer(b"".join(strings) + bytes(length), np.uint8)
    size = len(data) - length
    bits = len(data).bit_length()
    ranks, depth = np.zeros(len(data), np.uint64), min(8, length)
    for k in range(depth):
        ranks[: len(data) - k] = ranks[: len(data) - k] << np.uint64(8) | data[k:]
    while True:
        order = np.argsort(ranks)
        steps = np.ones(len(data), bool)
        steps[1:] = ranks[order][1:] != ranks[order][:-1]
        if depth == length:
            break
        place = np.empty(len(data), np.uint64)
        place[order] = np.cumsum(steps)
        ranks, known = place.copy(), depth
        for _ in range(64 // bits - 1):
            if depth < length:
                step = min(depth, length - known)
                ranks <<= np.uint64(bits)
                ranks[:-step] |= place[step:]
                depth = step + known
    ends = np.cumsum([len(s) for s in strings])
    inside = np.zeros(len(data), bool)
    starts = ends - [len(s) for s in strings]
    for start, end in zip(starts, ends, strict=True):
        inside[start : end - length + 1] = True
    # Suffixes that run into the next string are no windows; leave them out of the order.
    kept = inside[order]
    groups = np.cumsum(steps)[kept]
    order = order[kept]
    if keep_first:
        like = earlier_matches(order, groups)
    else:
        like = np.zeros(len(order), bool)
        like[1:] = groups[1:] == groups[:-1]
        like[:-1] |= like[1:]
    found = np.zeros(size, bool)
    found[order[like]] = True
    return [found[start : end - length + 1] for start, end in zip(starts, ends, strict=True)]


def _spans(marks: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The bytes that marked windows cover, as (start, end) of each unbroken row of marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
    return [(int(a), int(b) + length - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _runs(texts: DataFrame, length: int, anchor: int, keys: list[str]) -> DataFrame:
    """The runs of all texts, with the columns ``keys`` of their text."""
    names = ["anchor", "run", *keys, "start", "windows"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                anchors, runs, text, start, windows = text_runs(data, offsets, length, anchor)
                own = [batch[key].take(pa.array(first + text)) for key in keys]
                hashes = [pa.array(h.view(np.int64)) for h in (anchors, runs)]
                yield pa.RecordBatch.from_arrays([*hashes, *own, pa.array(start), pa.array(windows)], names)

    kinds = ", ".join(f"{key} {dict(texts.dtypes)[key]}" for key in keys)
    return texts.select(*keys, "text").mapInArrow(work, f"anchor bigint, run bigint, {kinds}, start bigint, windows bigint")


def _compare_runs(strings: DataFrame, length: int, chunk: int, keep_first: bool) -> DataFrame:
    """Repeated spans among the ``bytes`` of runs with the same ``anchor``; to keep first copies, ``row`` orders the texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            marks = repeated_windows([h[3] for h in held], length, keep_first) if held else []
            rows = [(h[1], h[2] + a, h[2] + b) for h, m in zip(held, marks, strict=True) for a, b in _spans(m, length)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc", "start", "end"])

        # Whole anchors are gathered until they fill a chunk: one suffix array serves many.
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc", "start", "bytes")), strict=True):
                if size > chunk and row[0] != held[-1][0]:
                    yield from spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        yield from spans(held)

    placed = strings.repartition("anchor").sortWithinPartitions("anchor", *(["row", "start"] if keep_first else []))
    return placed.mapInArrow(work, "doc bigint, start bigint, end bigint")


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    anchor: int = ANCHOR,
    chunk: int = 1 << 15,
    keep_first: bool = False,
) -> DataFrame:
    """Take out of every text each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts count as UTF-8 bytes, a null text as empty; strings never cross texts, may overlap, and are judged
    on the input.  One row per row of ``docs``: its id, ``n_bytes``, ``spans`` (start and end of each unbroken
    removed part) and ``kept`` (the other bytes, which may cut a character).  A repeated row is a repeat of
    its whole text.  ``chunk`` is how many bytes one suffix array takes, if no single anchor has more.

    With ``keep_first`` only strings that also start earlier are removed, so one copy of each passage stays: earlier in
    the same text, or in a text with a smaller id.  A null id comes last; rows with one id have some fixed order.
    """
    text = F.coalesce(text_col, F.lit(""))
    if keep_first:
        own = docs.select(F.col(id_col).alias("id"), text.alias("text"))
        texts = with_row_keys(own, "id").select(F.xxhash64("_row").alias("doc"), "id", "text", F.col("_row").alias("row"))
        keys, place = ["doc", "row"], F.struct("row", "start")
    else:
        texts = docs.select(F.xxhash64(id_col, text).alias("doc"), F.col(id_col).alias("id"), text.alias("text"))
        keys, place = ["doc"], F.col("doc")
    runs = _stored(_runs(texts, length, anchor, keys), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("run") < F.max("run")).alias("differ"))
    shared = join_group_facts(runs, _stored(anchors.where("places > 1"), "anchors"), ["anchor"], "places", "doc")
    shared = _stored(shared.where("places is not null"), "shared-runs")
    equal = _stored(shared.groupBy("anchor", "run").agg(F.count("*").alias("equal"), F.min(place).alias("one")), "equal-runs")
    judged = _stored(join_group_facts(shared, equal, ["anchor", "run"], "equal", "doc"), "judged-runs")
    is_one = place == F.col("one")
    whole = judged.where((F.col("equal") > 1) & ~(F.lit(keep_first) & is_one)).select("doc", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # Runs that differ are compared with one another and with one of each group of equal runs.
    unsure = judged.where(F.col("differ") & ((F.col("equal") == 1) | is_one)).select("doc", F.struct("anchor", "start", "windows").alias("run"))
    wanted = unsure.groupBy("doc").agg(F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, (content, runs) in enumerate(zip(batch["text"], batch["runs"], strict=True)):
                data = content.as_py().encode()
                for run in runs.as_py():
                    end = run["start"] + run["windows"] + length - 1
                    rows.append((k, run["anchor"], run["start"], data[run["start"] : end]))
            if rows:
                source, *columns = zip(*rows, strict=True)
                arrays = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)]
                own = [batch[key].take(pa.array(source)) for key in keys]
                yield pa.RecordBatch.from_arrays([*own, *arrays], [*keys, "anchor", "start", "bytes"])

    strings = texts.join(wanted.hint("merge"), "doc").select(*keys, "text", "runs")
    kinds = ", ".join(f"{key} {dict(texts.dtypes)[key]}" for key in keys)
    strings = strings.mapInArrow(cut, f"{kinds}, anchor bigint, start bigint, bytes binary")
    removed = whole.unionByName(_compare_runs(strings, length, chunk, keep_first)).groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sizes, spans, kept = [], [], []
                for content, parts in zip(rows["text"], rows["removed"], strict=True):
                    data, joined = content.as_py().encode(), []
                    for part in sorted((p["start"], p["end"]) for p in parts.as_py() or ()):
                        if joined and part[0] <= joined[-1][1]:
                            joined[-1] = joined[-1][0], max(part[1], joined[-1][1])
                        else:
                            joined.append(part)
                    edges = [0, *(edge for part in joined for edge in part), len(data)]
                    sizes.append(len(data))
                    spans.append([{"start": a, "end": b} for a, b in joined])
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                columns = [rows["id"], pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "spans", "kept"])

    schema = f"id {dict(texts.dtypes)['id']}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    joined = texts.join(removed.hint("merge"), "doc", "left").select("id", "text", "removed")
    return joined.mapInArrow(apply, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the passages that it shares with others or repeats."""
    found = remove_repeats(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
