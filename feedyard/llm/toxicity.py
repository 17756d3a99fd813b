"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The model is fitted on a bounded number of labelled texts.  Every hashed feature has its own learning
rate, and L1 regularisation leaves most weights at exactly zero, so what is broadcast for scoring is a
short list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.arrays import PUNCTUATION, joined_hashes, keep_rows, run_starts, text_blocks, word_hashes
from feedyard.sources.tables import read_table

#: Positions of the words of a feature: single words, neighbours, and pairs with one or two words between.
GRAMS = ((0,), (0, 1), (0, 2), (0, 3))
BIAS = 0


@dataclass(frozen=True)
class Learning:
    """Parameters of FTRL-proximal and of the feature space."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 3
    bits: int = 20


def features(texts: pa.Array, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each block of texts: its first row, the text number and hash bucket of all features, its length."""
    for first, data, offsets in text_blocks(texts):
        hashes, bounds = word_hashes(data, offsets, PUNCTUATION)
        texts_, buckets = [], []
        for gram in GRAMS:
            starts, text = run_starts(bounds, gram[-1] + 1)
            texts_.append(text)
            buckets.append((joined_hashes(hashes, starts, gram) >> np.uint64(64 - bits)).astype(np.int64))
        yield first, np.concatenate(texts_), np.concatenate(buckets), len(offsets) - 1


def fit(rows: list[np.ndarray], labels: list[int], learning: Learning) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights on texts, each given as its distinct buckets; returns the buckets with a weight, and the weights."""
    z, n = np.zeros(1 << learning.bits), np.zeros(1 << learning.bits)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == BIAS, 0.0, learning.l1), 0)
        return -shrunk / ((learning.beta + np.sqrt(n[at])) / learning.alpha + learning.l2)

    for epoch in range(learning.epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at = rows[k]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / learning.alpha * w
    everything = weights(np.arange(len(z)))
    kept = np.flatnonzero(everything)
    return kept, everything[kept]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    learning: Learning = Learning(),
) -> dict[int, float]:
    """Learn to tell texts labelled 1 from those labelled 0; returns the weight of each bucket that has one.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id; their texts meet in one task.
    Rows without a label are left out, null texts count as empty.  Without labelled rows there are no weights.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for first, text, buckets, count in features(batch["text"], learning.bits):
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(1, count))
                for k, found in enumerate(np.split(buckets[order], cuts)):
                    row = first + k
                    own = np.union1d(found, [BIAS]).astype(np.int32)
                    rows.append((batch["id"][row].as_py(), batch["label"][row].as_py(), own))
        rows.sort(key=lambda row: (row[0], row[1], len(row[2])))
        if rows:
            buckets, weights = fit([r[2] for r in rows], [r[1] for r in rows], learning)
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(weights)], ["bucket", "weight"])

    labelled = texts.join(F.broadcast(chosen), "id").select("id", "label", "text").repartition(1)
    found = labelled.mapInArrow(learn, "bucket bigint, weight double").toArrow()
    return dict(zip(found["bucket"].to_pylist(), found["weight"].to_pylist(), strict=True))


def _scorer(docs: DataFrame, weights: dict[int, float], bits: int) -> Callable[[pa.Array], np.ndarray]:
    shared = docs.sparkSession.sparkContext.broadcast(np.array(list(weights.items()), float).reshape(-1, 2))
    tables: list[np.ndarray] = []

    def score(texts: pa.Array) -> np.ndarray:
        if not tables:
            tables.append(np.zeros(1 << bits))
            tables[0][shared.value[:, 0].astype(np.int64)] = shared.value[:, 1]
        table = tables[0]
        sums = np.full(len(texts), table[BIAS])
        for first, text, buckets, count in features(texts.fill_null(""), bits):
            weighty = (table[buckets] != 0) & (buckets != BIAS)
            pairs = np.unique(text[weighty] << bits | buckets[weighty])
            sums[first : first + count] += np.bincount(pairs >> bits, table[pairs & ((1 << bits) - 1)], count)
        return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))

    return score


def score_toxicity(
    docs: DataFrame, weights: dict[int, float], id_col: str = "doc_id", text_col: str = "text", bits: int = Learning.bits
) -> DataFrame:
    """The id and the ``score`` (0 to 1, higher: more likely toxic) of each row of ``docs``.

    Each feature of a text counts once, however often it occurs.  Null and empty texts get the score of the
    bias alone.
    """
    score = _scorer(docs, weights, bits)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score(batch["text"]))], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(work, f"id {dict(texts.dtypes)['id']}, score double").withColumnRenamed("id", id_col)


def drop_toxic(
    docs: DataFrame, weights: dict[int, float], threshold: float = 0.3, text_col: str = "text", bits: int = Learning.bits
) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    score = _scorer(docs, weights, bits)
    return keep_rows(docs, lambda batch: score(batch[text_col]) < threshold)


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that never saw the held-out quarter of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    weights = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
