"""Near duplicates: an exact join of texts by the Jaccard similarity of their word 5-grams.

Two texts link when they share at least 80 % of their joint shingles, a Jaccard distance of 0.2 or less;
texts joined by a chain of links form one class.  The join works in regions:

1. Coarse regions.  Unrelated texts all lie at distance 1 from each other, so no text is a useful pivot
   for them.  The first pivots are therefore single shingles: of its shingles, ordered from rare to
   common, a text belongs to as many of the first as a text within 0.2 could lack, plus one.  Linked texts
   always meet in one of these.  Regions with the same first text are one region.
2. Counting a set's shingles in each of 256 fixed parts of all shingles gives its distances to 256 more pivots.
   By the triangle inequality the counts of linked sets differ by a ninth of their joint size at most.  Texts
   without such a partner leave the region before any text is moved.
3. Within a region, far-apart texts become pivots, each text belongs to the nearest, and by the triangle
   inequality it is also copied to every pivot that is at most 0.4 farther.  This repeats until a region
   stays whole, where texts are compared unless a chain already joins them.

A region larger than one task should hold is dealt out in parts, which all hold its pivot; only texts away
from the pivot are then compared across parts.  Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.arrays import WHITE_SPACE, joined_hashes, run_starts, text_blocks, word_hashes
from feedyard.llm.columns import join_group_facts, with_row_keys
from feedyard.llm.components import _stored, connected
from feedyard.sources.tables import read_table

WORDS = 5
PERCENT = 80
FAR = 1 - PERCENT / 100 + 1e-9


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than five words make one shingle, none make none."""
    for _, data, offsets in text_blocks(texts):
        hashes, bounds = word_hashes(data, offsets, WHITE_SPACE)
        starts, text = run_starts(bounds, WORDS)
        values = joined_hashes(hashes, starts, tuple(range(WORDS)))
        cuts = np.searchsorted(text, np.arange(1, len(bounds) - 1))
        for k, part in enumerate(np.split(values, cuts)):
            words = int(bounds[k + 1] - bounds[k])
            if 0 < words < WORDS:
                part = joined_hashes(hashes, bounds[k : k + 1], tuple(range(words)))
            yield np.unique(part)


def set_number(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall in each of 256 parts, up to 255."""
    return np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8)


def _common_shingles(texts: DataFrame, least: int, most: int) -> pa.Table:
    """Up to ``most`` shingles that stand in ``least`` texts or more: their ``count`` and the ``region`` they lead to.

    Only the order of shingles depends on this list, not which texts link, so a shingle may be missed
    where it is rare within a task.
    """

    def count(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        held.sort(key=lambda x: x[0])
        everything = np.concatenate([s for _, s in held])
        numbers = np.repeat(np.array([n for n, _ in held]), [len(s) for _, s in held])
        order = np.sort(everything)
        thrice = order[2:][order[2:] == order[:-2]]
        common = np.unique(thrice)
        at = np.minimum(np.searchsorted(common, everything), max(len(common) - 1, 0))
        hit = np.flatnonzero(common[at] == everything) if len(common) else np.zeros(0, int)
        values, first, counts = np.unique(everything[hit], return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(values.view(np.int64)), pa.array(counts), pa.array(numbers[hit][first], pa.int64())],
            ["shingle", "count", "region"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                if len(shingles):
                    held.append((set_number(shingles), shingles))
                    size += len(shingles)
                if size > 1 << 21:
                    yield count(held)
                    held, size = [], 0
        if held:
            yield count(held)

    return (
        texts.select("text")
        .mapInArrow(find, "shingle bigint, count bigint, region bigint")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"), F.min("region").alias("region"))
        .where(F.col("count") >= least)
        .orderBy(F.desc("count"), "shingle")
        .limit(most)
        .toArrow()
    )


def _signatures(texts: DataFrame, common: pa.Table) -> DataFrame:
    """For each text the number of its set, its size, and its first shingles: rare ones as ``keys``, common ones as ``regions``."""
    order = np.argsort(common["shingle"].to_numpy().view(np.uint64))
    shared = texts.sparkSession.sparkContext.broadcast(
        {
            "shingle": common["shingle"].to_numpy().view(np.uint64)[order],
            "count": common["count"].to_numpy()[order],
            "region": common["region"].to_numpy()[order],
        }
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, regions = (shared.value[k] for k in ("shingle", "count", "region"))
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"]):
                size = len(shingles)
                first = size - (PERCENT * size + 99) // 100 + 1 if size else 0
                at = np.searchsorted(known, shingles)
                at[at == len(known)] = 0
                often = known[at] == shingles if len(known) else np.zeros(size, bool)
                rare = shingles[~often][:first]
                rest = at[often]
                rest = rest[np.lexsort((known[rest], counts[rest]))][: first - len(rare)] if len(rare) < first else rest[:0]
                number = set_number(shingles) if size else None
                rows.append((number, size, sketch(shingles).tobytes(), rare.view(np.int64), np.unique(regions[rest])))
            numbers, sizes, sketches, keys, places = zip(*rows, strict=True)
            lists = [
                pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, part)]), pa.int32()), pa.array(np.concatenate(part), pa.int64())
                )
                for part in (keys, places)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["content"], pa.array(numbers, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches), *lists],
                ["id", "content", "number", "n_shingles", "sketch", "keys", "regions"],
            )

    kind = dict(texts.dtypes)["id"]
    schema = f"id {kind}, content bigint, number bigint, n_shingles bigint, sketch binary, keys array<bigint>, regions array<bigint>"
    return texts.mapInArrow(sign, schema)


def _with_partners(members: DataFrame) -> DataFrame:
    """Members of regions, without those whose size and sketch rule out every other member."""

    def plausible(rows: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(rows)
        sizes = table["n_shingles"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16)
        kept = np.zeros(len(sizes), bool)
        for k in range(len(sizes) - 1):
            both = sizes[k] + sizes[k + 1 :]
            near = 9 * np.abs(sizes[k] - sizes[k + 1 :]) <= both
            near[near] = 9 * np.abs(sketches[k + 1 :][near] - sketches[k]).sum(1, dtype=np.int64) <= both[near]
            kept[k] |= near.any()
            kept[k + 1 :] |= near
        return table.filter(pa.array(kept)).drop_columns(["n_shingles", "sketch"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, region = [], None
        for batch in batches:
            regions = batch["region"].to_numpy()
            cuts = [0, *(np.flatnonzero(regions[1:] != regions[:-1]) + 1).tolist(), len(regions)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end > start:
                    if held and regions[start] != region:
                        yield from plausible(held).to_batches()
                        held = []
                    held.append(batch.slice(start, end - start))
                    region = regions[start]
        if held:
            yield from plausible(held).to_batches()

    return members.repartition("region").sortWithinPartitions("region").mapInArrow(work, members.drop("n_shingles", "sketch").schema)


class Region:
    """The texts of one region, joined to classes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(self.shingles.max() + 1, np.int32)
        self.classes = np.arange(len(sets))

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many shingles ``one`` has in common with each of ``others``."""
        own = self.shingles[self.bounds[one] : self.bounds[one + 1]]
        self.marked[own] = 1
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.bounds[others] - ends + sizes, sizes)
        found = np.add.reduceat(self.marked[self.shingles[at]], ends - sizes)
        self.marked[own] = 0
        return found

    def distances(self, one: int, others: np.ndarray) -> np.ndarray:
        both = self.shared(one, others)
        return 1 - both / (self.sizes[one] + self.sizes[others] - both)

    def compare(self, members: np.ndarray) -> None:
        """Compare all members that no chain joins yet."""
        for k, one in enumerate(members[:-1]):
            others = members[k + 1 :]
            sizes, own = self.sizes[others], self.sizes[one]
            near = (100 * np.minimum(sizes, own) >= PERCENT * np.maximum(sizes, own)) & (self.classes[others] != self.classes[one])
            others = others[near]
            if len(others):
                both = self.shared(one, others)
                linked = others[100 * both >= PERCENT * (self.sizes[one] + self.sizes[others] - both)]
                if len(linked):
                    joined = np.append(self.classes[linked], self.classes[one])
                    self.classes[np.isin(self.classes, joined)] = joined.min()

    def join(self, members: np.ndarray, pivots: int = 8) -> None:
        """Join ``members`` by regions around pivots, down to regions that do not split."""
        if len(members) <= 4 * pivots:
            return self.compare(members)
        distances = [self.distances(members[0], members)]
        while len(distances) < pivots:
            farthest = int(np.argmax(np.min(distances, axis=0)))
            distances.append(self.distances(members[farthest], members))
        nearest = np.min(distances, axis=0)
        regions = [members[d <= nearest + 2 * FAR] for d in distances if (d <= nearest).any()]
        if sum(map(len, regions)) > 1.5 * len(members) or max(map(len, regions)) > 0.9 * len(members):
            return self.compare(members)
        for region in regions:
            self.join(region, pivots)
        return None


def _join_regions(members: DataFrame) -> DataFrame:
    """Links within each (``region``, ``part``): ``number`` and the smallest number of its class there.

    ``away`` marks texts that are no direct neighbours of the region's ``pivot``.
    """

    def links(region: list[tuple[int, int, np.ndarray]]) -> list[tuple]:
        found = {number: (number, pivot, shingles) for number, pivot, shingles in region}
        numbers = np.array(sorted(found))
        if len(numbers) < 2:
            return []
        joined = Region([found[n][2] for n in numbers.tolist()])
        everyone = np.arange(len(numbers))
        joined.join(everyone)
        pivot = min(int(np.searchsorted(numbers, region[0][1])), len(numbers) - 1)
        away = joined.distances(pivot, everyone) > FAR
        return list(zip(numbers.tolist(), numbers[joined.classes].tolist(), away.tolist(), strict=True))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output(key: tuple, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            if rows:
                number, least, away = zip(*rows, strict=True)
                columns = [pa.array([key[0]] * len(rows), pa.int64()), pa.array(number), pa.array(least), pa.array(away)]
                yield pa.RecordBatch.from_arrays(columns, ["region", "number", "class", "away"])

        key, held = None, []
        for batch in batches:
            places = zip(*(batch[c].to_pylist() for c in ("region", "part", "number", "pivot")), strict=True)
            for (region, part, number, pivot), shingles in zip(places, shingle_sets(batch["text"]), strict=True):
                if (region, part) != key:
                    yield from output(key, links(held))
                    key, held = (region, part), []
                held.append((number, pivot, shingles))
        yield from output(key, links(held))

    placed = members.select("region", "part", "number", "pivot", "text")
    placed = placed.repartition("region", "part").sortWithinPartitions("region", "part")
    return placed.mapInArrow(work, "region bigint, number bigint, class bigint, away boolean")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_size: int = 2000,
    common_from: int = 64,
    max_common: int = 1_000_000,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id of its class.

    Words are what white space separates, A-Z lower-cased.  Null and empty texts, and texts of white space,
    have no shingles and link with nothing; equal texts link.  In a class, null ids count only if all are null.

    ``region_size`` bounds the texts that one task compares at a time.  ``common_from`` and ``max_common``
    (16 bytes each are broadcast) say which shingles count as common; they change the speed, not the result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = _stored(_signatures(texts, _common_shingles(texts, common_from, max_common)), "signatures")

    # Regions of texts with equal first shingles; a shingle that only one text has leads nowhere.
    sharing = Window.partitionBy("key")
    rare = (
        signed.where("n_shingles > 0")
        .select("number", F.explode("keys").alias("key"))
        .select("number", F.min("number").over(sharing).alias("region"), F.max("number").over(sharing).alias("last"))
        .where("region < last")
        .select("number", "region")
    )
    common = signed.select("number", F.explode("regions").alias("region"))
    places = _stored(rare.unionByName(common).distinct(), "regions")
    regions = places.groupBy("region").agg(F.count("*").alias("members"), F.min("number").alias("pivot"))
    regions = _stored(regions.where("members > 1"), "region-sizes")

    # One text stands for all with the same set.
    first = signed.where("n_shingles > 0").groupBy("number").agg(
        F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "content", "n_shingles", "sketch")).alias("first"), F.count("*").alias("rows")
    )
    sets = _stored(first.select("number", "first.*", "rows").drop("nameless"), "sets")
    members = join_group_facts(places, regions, ["region"], "members", "number").where("members is not null")
    parts = F.ceil(F.col("members") / region_size)
    members = members.withColumn("parts", parts).join(sets.drop("rows"), "number")
    members = members.select("region", "number", "members", "pivot", "parts", "id", "content", "n_shingles", "sketch")
    split = F.col("members") > region_size
    members = _stored(_with_partners(members.where(~split)).unionByName(members.where(split).drop("n_shingles", "sketch")), "members")

    def with_texts(rows: DataFrame) -> DataFrame:
        # Members grow with the table, so they are shuffled at every size, never broadcast.
        source = texts.select(F.col("id").alias("_id"), F.col("content").alias("_content"), "text")
        return rows.hint("merge").join(source, F.col("id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")))

    own = F.pmod(F.xxhash64("number"), "parts")
    everywhere = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    dealt = members.withColumn("part", F.explode(F.when(F.col("number") == F.col("pivot"), everywhere).otherwise(F.array(own))))
    links = _stored(_join_regions(with_texts(dealt)), "links")
    edges = links.select(F.col("number").alias("a"), F.col("class").alias("b"))

    large = regions.where(F.col("members") > region_size).select("region")
    if not large.isEmpty():
        # Texts away from the pivot meet every part of their region, in parts of their own.
        away = links.where("away").join(large, "region").select("region", "number").distinct()
        groups = away.groupBy("region").agg(F.ceil(F.count("*") / region_size).alias("groups"))
        turns = F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)
        wide = members.join(groups, "region")
        visited = wide.withColumn("part", own).withColumn("turn", F.explode(turns))
        visiting = (
            wide.join(away, ["region", "number"], "semi")
            .withColumn("part", F.explode(everywhere))
            .withColumn("turn", F.pmod(F.xxhash64("number", F.lit(1)), "groups"))
        )
        columns = ["region", "number", "pivot", "id", "content", (F.col("part") * F.col("groups") + F.col("turn")).alias("part")]
        across = with_texts(visited.select(*columns).unionByName(visiting.select(*columns)).distinct())
        across = across.withColumn("pivot", F.min("number").over(Window.partitionBy("region", "part")))
        edges = edges.unionByName(_join_regions(across).select(F.col("number").alias("a"), F.col("class").alias("b")))

    classes = connected(edges).withColumnRenamed("vertex", "number")
    numbered = sets.join(classes, "number", "left").withColumn("component", F.coalesce("component", "number"))
    least = numbered.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("members"))
    numbered = join_group_facts(numbered, _stored(least, "classes"), ["component"], "members", "number")
    facts = _stored(numbered.where("rows > 1 or members > 1").select("number", "rows", "component_id"), "linked-sets")
    alone = F.when(F.col("n_shingles") == 0, F.xxhash64("id", "content")).otherwise(F.col("number"))
    rows = signed.select("id", "n_shingles", alone.alias("number"))
    found = join_group_facts(rows, facts, ["number"], "rows", "id")
    component = F.when((F.col("n_shingles") == 0) | F.col("rows").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each class of near duplicates, the one with the smallest id.

    Ids may be null or repeat: a null id loses against any other, and of rows with the same id one stays.
    """
    names = {column: f"column{k}" for k, column in enumerate(docs.columns)}  # none is called ``_row``
    rows = with_row_keys(docs.toDF(*names.values()), names[id_col])
    classes = near_duplicates(rows, "_row", names[text_col])
    dropped = classes.where(F.col("component_id") != F.col("_row")).select("_row")
    return rows.join(dropped, "_row", "anti").select(*names.values()).toDF(*docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
