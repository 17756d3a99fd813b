"""Source divergence: which sources of a language use other words, and which words set a source apart.

Terms are shuffled as 64-bit digests.  The smallest and largest term behind each digest show whether two
terms share it; such a digest is split by its terms, so counts stay exact.  Text comes back only for the
terms that are reported.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.arrays import byte_table, spaced_words, text_blocks, word_spans
from feedyard.session import fresh_dir
from feedyard.sources.files import remove_working_folder
from feedyard.sources.tables import read_table

#: ASCII characters other than letters stand between terms.
_BETWEEN = byte_table(bytes(b for b in range(128) if chr(b) not in string.ascii_letters))
_PARTS = 1_000_000_000
_FLUSH_BYTES = 1 << 24
_ROWS = "lang string, source string, term string, count long, docs long"


def _counted(groups: pa.Array, words: list[pa.Array], texts: list[np.ndarray]) -> pa.RecordBatch:
    """Occurrences and texts of each term in each group of texts."""
    terms = pa.chunked_array(words, pa.large_string()).dictionary_encode().unify_dictionaries()
    names = terms.chunk(0).dictionary
    kinds = np.int64(max(1, len(names)))
    term = np.concatenate([c.indices.to_numpy() for c in terms.chunks]).astype(np.int64)
    pairs, count = np.unique(np.concatenate(texts) * kinds + term, return_counts=True)
    group = groups.indices.to_numpy()[pairs // kinds].astype(np.int64)
    keys, place = np.unique(group * kinds + pairs % kinds, return_inverse=True)
    whole = groups.dictionary.take(pa.array(keys // kinds))
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, place, count)
    columns = [whole.field(0), whole.field(1), names.take(pa.array(keys % kinds)).cast(pa.string()), pa.array(sums)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.bincount(place, minlength=len(keys)))], _ROWS.split()[::2])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows of (``lang``, ``source``, ``text``), the counts of each term, summed over some megabytes of text."""
    for batch in batches:
        keys, place = {}, np.zeros(len(batch), np.int32)
        for row, key in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)):
            place[row] = keys.setdefault(key, len(keys))
        named = pa.StructArray.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string())], ["lang", "source"])
        groups = pa.DictionaryArray.from_arrays(pa.array(place), named)
        words, texts, size = [], [], 0
        for first, data, offsets in text_blocks(batch["text"]):
            starts, ends = word_spans(data, offsets, _BETWEEN)
            spaced, firsts = spaced_words(data, starts, ends)
            # Each word without the space behind it.
            bare = np.delete(spaced, firsts[1:] - 1)
            firsts = firsts - np.arange(len(firsts))
            words.append(pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(firsts.astype(np.int64)), pa.py_buffer(bare)))
            texts.append(first + np.searchsorted(offsets, starts, "right") - 1)
            size += len(data)
            if size > _FLUSH_BYTES:
                yield _counted(groups, words, texts)
                words, texts, size = [], [], 0
        if words:
            yield _counted(groups, words, texts)


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)`` in whole numbers, three decimals at a time so that nothing overflows."""
    share, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _pair_sums(groups: dict[str, tuple[list[str], np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum the divergence of each pair of sources over the terms of a task; ``groups``: sources and their totals by language."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        places = {lang: {s: k for k, s in enumerate(sources)} for lang, (sources, _) in groups.items()}
        for batch in batches:
            rows: dict[str, list] = {}
            for lang, found in zip(batch["lang"].to_pylist(), batch["found"].to_pylist(), strict=True):
                rows.setdefault(lang, []).append(found)
            for lang, terms in rows.items():
                sources, totals = groups[lang]
                step = max(1, (1 << 20) // len(sources))
                for low in range(0, len(terms), step):
                    counts = np.ones((len(terms[low : low + step]), len(sources)), np.int64)
                    for row, found in enumerate(terms[low : low + step]):
                        for one in found:
                            counts[row, places[lang][one["source"]]] += one["count"]
                    p = _shares(counts, totals)
                    total = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                    for k in range(len(sources)):
                        q = p[:, k : k + 1]
                        total[:, k] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, total in sums.items():
            sources = pa.array(groups[lang][0], pa.string())
            for k, source in enumerate(groups[lang][0]):
                same = [pa.array([v] * len(sources), pa.string()) for v in (lang, source)]
                yield pa.RecordBatch.from_arrays([*same, sources, pa.array(total[k])], ["lang", "source", "item", "value"])

    return work


def _share(count: str, total: str) -> Column:
    """As ``_shares``, on columns."""
    return F.expr(f"1 + (cast({_PARTS} as decimal(10, 0)) * ({count} + 1)) div ({total})")


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = 3,
    max_terms: int = 200,
    digest: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Rank, for each source of a language, the other sources and the terms by how far it departs from them.

    Terms are runs of letters, A-Z lower-cased; a language keeps those in at least ``min_docs`` of its rows.
    A source gives each kept term the share ``p = 1 + floor(10**9 * (count + 1) / (all + kept terms))``, and so
    does the language as a whole.  Against shares ``q`` a term diverges by ``floor((p - q)**2 / q)``.
    Rows of part ``pair`` sum this over all kept terms against each other source; rows of part ``term``
    hold the ``max_terms`` terms that diverge most upwards from the language.  Ties are ranked by ``item``.

    Null texts, languages and sources count as empty ones; a source without any term is ranked too, and
    repeated rows count each time.  A language's sources have to be few enough to list all pairs of them, as the
    result does; their totals pass through the driver.
    """
    spark, folders = docs.sparkSession, []

    def stored(df: DataFrame, name: str) -> DataFrame:
        folders.append(fresh_dir(spark, name))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = stored(rows.mapInArrow(count_terms, _ROWS), "term-counts").withColumn("digest", digest("term"))
    texts = stored(counts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-texts")
    shared = stored(texts.where("term <> last").select("digest", F.lit(True).alias("shared")), "shared-digests")
    # ``split`` is the term itself where its digest stands for several, else null.
    keyed = counts.join(shared, "digest", "left").withColumn("split", F.when(F.col("shared"), F.col("term")))
    term = ["lang", "digest", "split"]
    kept = stored(
        keyed.groupBy(*term, "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .groupBy(*term).agg(
            F.sum("count").alias("count"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("found")
        ).where(F.col("docs") >= min_docs),
        "kept-terms",
    )
    postings = kept.select(*term, F.col("count").alias("lang_count"), F.inline("found"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_all"))
    groups = stored(
        rows.select("lang", "source").distinct()
        .join(postings.groupBy("lang", "source").agg(F.sum("count").alias("all")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0).orderBy("lang", "source"),
        "source-totals",
    )
    totals: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.collect():
        sources, sizes = totals.setdefault(row["lang"], ([], []))
        sources.append(row["source"])
        sizes.append(max(1, row["all"] + row["terms"]))
    by_lang = {lang: (sources, np.array(sizes, np.int64)) for lang, (sources, sizes) in totals.items()}

    sums = kept.select("lang", "found").mapInArrow(_pair_sums(by_lang), "lang string, source string, item string, value long")
    names = groups.select("lang", "source")
    pairs = (
        names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item")
        .join(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    )

    source = Window.partitionBy("lang", "source")
    above = (
        postings.join(F.broadcast(groups), ["lang", "source"])
        .withColumns({"p": _share("count", "all + terms"), "q": _share("lang_count", "lang_all + terms")})
        .where("p > q").select("lang", "source", "digest", "split", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    # The least value that can be ranked comes first, so that ties at the end are told apart by their text.
    least = (
        above.withColumn("rank", F.row_number().over(source.orderBy(F.desc("value")))).where(F.col("rank") <= max_terms)
        .groupBy("lang", "source").agg(F.min("value").alias("least"))
    )
    terms = (
        above.join(F.broadcast(least), ["lang", "source"]).where("value >= least")
        .join(texts.select("digest", "term"), "digest")
        .select("lang", "source", F.lit("term").alias("part"), F.coalesce("split", "term").alias("item"), "value")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_terms)
    )
    out = fresh_dir(spark, "source-divergence")
    ranked.write.parquet(out)
    for folder in folders:
        remove_working_folder(spark, folder)
    return spark.read.schema(ranked.schema).parquet(out)


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of the documents depart from each other and from their language."""
    return source_divergence(read_table(spark, root, "documents"))
