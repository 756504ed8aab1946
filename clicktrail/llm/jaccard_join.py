"""Near-duplicate documents by an exact join in the metric space of Jaccard distance.

A document is the set of its word shingles. Two documents link when their
Jaccard distance is within a radius.

1. *Top regions.* Almost all documents are at distance 1 from each other, where
   document pivots tell nothing apart. The first pivots are therefore single
   shingles: a document belongs to the regions of its first shingles in hash
   order, as many as guarantee that linked documents share one. Regions are
   merged by the smallest set in them.
2. *Pruning.* Shingles that only one set has are surely missing from all others.
   A set with more of them than a link allows leaves its regions before any
   shingles are moved, and every set leaves the regions that hold few of its
   shingles, as long as linked sets keep one in common.
3. *Joining a region.* Pivots are chosen among its documents, each document
   goes to the nearest, and documents within twice the radius of a border are
   replicated to both sides, by the triangle inequality. Regions are split
   again until they are small or no longer shrink, and then joined exactly.
   Large regions are dealt out as pairs of chunks.
4. Links become components without ever gathering a group.

Equal sets are one node throughout, so copies cost nothing after the first step.
Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicktrail.llm.components import components
from clicktrail.llm.tables import written
from clicktrail.llm.text import RangeHash, as_texts, mix, slices

SHINGLE = 5
PERCENT = 80
CHUNK = 2000
LEAF = 48


def listed_share(percent: int) -> float:
    """Sets list all their shingles below this share of the hash range, so that a shingle missing there is known to be missing.

    Linked sets may differ in ``1 - percent / 100`` of their shingles. Only
    where more than that are listed can a set count on common ones among them,
    and so leave regions. Below a half, hashes stay positive as signed numbers.
    """
    return min(0.45, (1 - percent / 100) * 4 / 3)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a shorter text is one shingle."""
    texts = as_texts(column)
    starts, ends, before = texts.words()
    words = RangeHash(texts.byte_hash(lower=True).of(starts, ends))
    grams, counts = words.grams(size), np.diff(before)
    sets = [np.unique(grams[a : max(a, b - size + 1)]) for a, b in zip(before.tolist(), before[1:].tolist())]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for text, value in zip(short.tolist(), words.of(before[short], before[short + 1])):
        sets[text] = np.array([value])
    return sets


def least_overlap(a, b, percent: int):
    """Shingles that sets of ``a`` and ``b`` shingles must share to have a similarity of ``percent``."""
    return -(-percent * (a + b) // (100 + percent))


# --- joining the sets of one region ---------------------------------------------


class Region:
    """Sets of one region, joined by pivots. ``parent`` links each set to others of its component."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        names, self.keys = np.unique(np.concatenate(sets), return_inverse=True)
        self.in_pivot = np.zeros(len(names), dtype=bool)
        self.percent, self.radius = percent, 1 - percent / 100
        self.parent = list(range(len(sets)))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Jaccard distances from a pivot; documents within the radius are linked to it."""
        own = self.keys[self.offsets[pivot] : self.offsets[pivot + 1]]
        sizes = self.sizes[members]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.offsets[members] - (ends - sizes), sizes)
        self.in_pivot[own] = True
        shared = np.add.reduceat(self.in_pivot[self.keys[at]], ends - sizes, dtype=np.int64)
        self.in_pivot[own] = False
        union = sizes + len(own) - shared
        for x in members[100 * shared >= self.percent * union].tolist():
            self.parent[self.root(x)] = self.root(pivot)
        return 1 - shared / union

    def join(self, members: np.ndarray) -> None:
        """Links all pairs of ``members`` within the radius, at least by a path."""
        if len(members) > LEAF:
            pivots = [int(members[0])]
            distance = [self.distances(pivots[0], members)]
            for _ in range(3):  # the next pivot is the document farthest from all pivots so far
                pivots.append(int(members[np.min(distance, axis=0).argmax()]))
                distance.append(self.distances(pivots[-1], members))
            table = np.array(distance)
            home = table.min(axis=0)
            near = (table <= home + 2 * self.radius + 1e-9) & (table < 1)
            # Who shares nothing with any pivot has a region of its own, with all that may link to such documents.
            far = home >= 1 - self.radius - 1e-9
            regions = [members[own] for own in [*near, far] if own.any()]
            if max(map(len, regions)) <= 0.7 * len(members) and sum(map(len, regions)) <= 1.5 * len(members):
                for region in regions:
                    self.join(region)
                return
        self.compare(members)

    def compare(self, members: np.ndarray) -> None:
        """Compares each document outside the largest component with those that may link to it.

        Linked documents share one of their first shingles, rarest in the region
        first, so a passage that all of them have brings no pair together. Of
        any two components one is not the largest, so no link between
        components is missed, and a group of near copies costs few comparisons.
        """
        if len(members) < 2:
            return
        pivot = self.distances(int(members[0]), members)
        sizes = self.sizes[members]
        before = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(members)), sizes)
        place = np.arange(len(owner)) - before[owner]
        _, key, counts = np.unique(self.keys[self.offsets[members][owner] + place], return_inverse=True, return_counts=True)
        key = key[np.lexsort((key, counts[key], owner))]
        first = (place <= sizes[owner] - -(-self.percent * sizes[owner] // 100)) & (counts[key] > 1)
        owner, key = owner[first], key[first]
        begin = np.searchsorted(owner, np.arange(len(members) + 1))
        having = owner[np.argsort(key, kind="stable")]
        ends = np.cumsum(np.bincount(key, minlength=len(counts)))

        roots = np.array([self.root(x) for x in members.tolist()])
        names, number = np.unique(roots, return_counts=True)
        largest = int(names[number.argmax()])
        for x in range(len(members)):
            if roots[x] == self.root(largest) or begin[x] == begin[x + 1]:
                continue
            near = np.unique(np.concatenate([having[ends[k - 1] if k else 0 : ends[k]] for k in key[begin[x] : begin[x + 1]].tolist()]))
            near = near[(roots[near] != roots[x]) & (np.abs(pivot[near] - pivot[x]) <= self.radius + 1e-9)]
            if len(near):
                self.distances(int(members[x]), members[near])
                for old in np.unique(roots[np.append(near, x)]).tolist():
                    if self.root(old) != old:
                        roots[roots == old] = self.root(old)


def _join_group(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("node").to_numpy()
        ids, first = np.unique(ids, return_index=True)
        sets = group.column("shingles").take(pa.array(first)).to_pylist()
        region = Region([np.frombuffer(s, np.uint64) for s in sets], percent)
        region.join(np.arange(len(ids)))
        roots = np.array([region.root(x) for x in range(len(ids))], dtype=np.int64)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[roots[linked]], pa.int64())})

    return run


# --- the join over all documents -------------------------------------------------


def _listed_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set as a node (the hash of the set) and size, with its first shingles where the task sees the set first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            rows = []
            for doc_id, own in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), size)):
                n, node, keys = len(own), None, None
                if n:
                    node = int(np.add.reduce(mix(own.copy())).view(np.int64))
                    if node not in seen:
                        seen.add(node)
                        first = n - -(-percent * n // 100) + 1
                        keys = own[: max(first, int(np.searchsorted(own, np.uint64(listed_share(percent) * 2**64))))].view(np.int64)
                rows.append((doc_id, n, node, keys))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n", "node", "keys"])

    return docs.mapInArrow(run, "doc_id bigint, n bigint, node bigint, keys array<bigint>")


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """Region and node of all sets that may have a link there."""
    key = Window.partitionBy("key")
    placed = sets.where("keys is not null").select("node", F.explode("keys").alias("key"))
    placed = placed.select("node", "key", F.min("node").over(key).alias("region"), F.max("node").over(key).alias("high"))
    lone = F.col("region") == F.col("high")
    listed = (F.col("key") >= 0) & (F.col("key") < int(listed_share(percent) * 2**64))
    places = written(
        placed.groupBy("node", F.when(~lone, F.col("region")).alias("region")).agg(F.sum(listed.cast("long")).alias("listed")),
        "jaccard-places",
    )
    # A set that several tasks listed has its shingles several times.
    times = sets.where("keys is not null").groupBy("node").agg(F.first("n").alias("n"), F.count("*").alias("times"))
    node = Window.partitionBy("node")
    few_first = node.orderBy("listed", "region").rowsBetween(Window.unboundedPreceding, 0)
    members = places.join(times, "node").select(
        "node",
        "region",
        "n",
        F.floor(F.coalesce(F.sum(F.when(F.col("region").isNull(), F.col("listed"))).over(node), F.lit(0)) / F.col("times")).alias("lone"),
        F.floor(F.sum("listed").over(node) / F.col("times")).alias("own"),
        (F.sum(F.when(F.col("region").isNotNull(), F.col("listed")).otherwise(0)).over(few_first) / F.col("times")).alias("left_out"),
    )
    # Linked sets share at least ``common`` listed shingles. If each leaves regions with less than half of that, some
    # shared shingle is in a region that both keep.
    common = F.col("own") - F.col("n") + F.ceil(F.col("n") * percent / 100)
    members = members.where(F.col("region").isNotNull() & (2 * F.col("left_out") >= common)).select("region", "node", "n", "lone")

    def prune(group: pa.Table) -> pa.Table:
        region, node, n, lone = (group.column(c).to_numpy() for c in ("region", "node", "n", "lone"))
        order = np.lexsort((n, region))
        region, node, n, lone = region[order], node[order], n[order], lone[order]
        small = lone <= n - least_overlap(n, n, percent)  # may be the smaller set of a link
        keep = np.zeros(len(n), dtype=bool)
        for begin, end in _ranges(region):
            sizes = n[begin:end][small[begin:end]]
            if len(sizes):
                # Partners that are no larger, from the smallest allowed; the set itself is one of them if it is small.
                own, missing = n[begin:end], lone[begin:end]
                low = np.searchsorted(sizes, -(-percent * own // 100))
                partner = sizes[np.minimum(low, len(sizes) - 1)]
                larger = (partner * 100 >= percent * own) & (partner <= own) & (missing <= own - least_overlap(own, partner, percent))
                keep[begin:end] = small[begin:end] | larger
                if keep[begin:end].sum() < 2:
                    keep[begin:end] = False
        return pa.table({"region": region[keep], "node": node[keep]})

    groups = max(1, members.count() // 50_000)
    kept = members.groupBy(F.pmod("region", F.lit(groups)).alias("group")).applyInArrow(prune, "region bigint, node bigint")
    # A region whose sets all have another as their largest has nothing to add: so it is with most regions of near copies.
    node, region = Window.partitionBy("node"), Window.partitionBy("region")
    kept = kept.withColumn("size", F.count("*").over(region))
    kept = kept.withColumn("home", F.max(F.struct("size", "region")).over(node)["region"])
    kept = kept.withColumn("low", F.min("home").over(region)).withColumn("high", F.max("home").over(region))
    return kept.where("low != high or low = region").select("region", "node")


def _ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups documents that are linked by chains of near copies.

    A document is the set of its distinct shingles of ``size`` words, lower
    case for A to Z; with fewer words, the whole sequence is one. Two link when
    the Jaccard similarity is ``percent`` or more. Without words or text, a
    document has an empty set and links with nothing. Takes ``doc_id`` and
    ``text`` and ignores other columns; repeated rows link with each other.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(_listed_sets(docs, size, percent), "jaccard-sets")
    regions = written(_regions(sets, percent), "jaccard-regions")

    # Chunks of large regions meet in pairs.
    sized = regions.withColumn("chunks", F.ceil(F.count("*").over(Window.partitionBy("region")) / CHUNK).cast("int"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    pairs = sized.withColumn("chunk", chunk).select(
        "region", "node", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    )
    pairs = pairs.select("region", "node", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"))

    # One document of each set is read, and its shingles go straight to its regions.
    wanted = sets.where("keys is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(pairs, "node")
    wanted = wanted.groupBy("doc_id", "node").agg(F.collect_list(F.struct("region", "one", "two")).alias("places"))

    def to_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            own = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
            nodes, places = part.column("node").to_pylist(), part.column("places").to_pylist()
            for node, shingles, at in zip(nodes, own, places):
                for i in range(0, len(at), 64):
                    rows = [(p["region"], p["one"], p["two"], node, shingles) for p in at[i : i + 64]]
                    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["region", "one", "two", "node", "shingles"])

    placed = docs.join(wanted, "doc_id").select("text", "node", "places")
    placed = placed.mapInArrow(to_regions, "region bigint, one int, two int, node bigint, shingles binary")
    links = placed.groupBy("region", "one", "two").applyInArrow(_join_group(percent), "a bigint, b bigint")

    smallest = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    rooted = smallest.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.select("node", "root").join(names, "root").select("node", "component_id")
    found = sets.where("n > 0").select("doc_id", "n", "node").join(named, "node")
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        sets.where("n = 0").select("doc_id", "n", F.col("doc_id"))
    )
