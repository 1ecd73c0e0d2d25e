"""Documents that share most of their word shingles, found with signature trees.

A document's set holds its distinct shingles of 5 lower-case words. Two
documents link when their sets' Jaccard similarity is 0.8 or more.

A signature is a bitmap with one bit per hashed shingle. A signature tree
combines sets in pairs, and those pairs again, up to one root. Each node holds
the OR of the bitmaps below it, their range of set sizes, and the most shingles
that one set loses to shared bits. From two nodes alone follows the greatest
overlap that a set of one can have with a set of the other. Going down two
branches at once drops all pairs of sets below them where that is too small. It
also drops them once all these sets are known to be connected, so a group of
thousands of near copies takes few comparisons.

The trees stay small because only sets that can link meet in one. Of two linked
sets, each has a shingle of the other among its first fifth, in any order that
all documents share. The order is by hash, with the most frequent shingles last
(HOT at most), so a passage in many documents brings none of them together. The
sets that share such a shingle are compared by signature first. What may link
forms clusters, and their documents are read once more for the exact check.
A cluster too large for one task is dealt into blocks three times, which
connects almost all of it; what is left is compared with all of its blocks.

Sets are told apart by 64-bit hashes: among ten billion different sets, about
three pairs would be taken as equal.

Defined cases: a document of 1 to 4 words has all of them as one shingle;
documents without words or text have an empty set and link with nothing; rows
without a doc_id are counted but not linked; rows that repeat a doc_id and text
get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factflow.llm.tables import saved
from factflow.operators.components import connected_components
from factflow.session import ship_by_value

SHINGLE = 5
PERCENT = 80
HOT = 2**18
HOT_IN_BATCH = 4
SMALL_GROUP = 256
BLOCK_SHINGLES = 2**22
DEALS = 3
# Odd factors that tell a shingle's places apart.
PLACES = np.array([xxhash.xxh64_intdigest(bytes([place])) | 1 for place in range(SHINGLE)], np.uint64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """The hashes of a text's different shingles, sorted."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE, len(words))
    if not length:
        return np.zeros(0, np.int64)
    parts = (hashes[i : len(words) - length + 1 + i] * PLACES[i] for i in range(length))
    return np.unique(sum(parts, np.uint64(0)).view(np.int64))


def signature(hashes: np.ndarray, width: int) -> int:
    """A bitmap of ``width`` bits, a power of two, with the bit of each hash set."""
    flags = np.zeros(width, np.uint8)
    flags[hashes & (width - 1)] = 1
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def width_for(size: int) -> int:
    """Bits of the signature of a set: one to two for each shingle."""
    return max(64, 2 ** size.bit_length())


def narrowed(bits: int, width: int, wanted: int) -> int:
    """The same set's signature of fewer bits."""
    while width > wanted:
        width //= 2
        bits = bits >> width | bits & ((1 << width) - 1)
    return bits


def may_link(size_a: int, size_b: int, overlap: int) -> bool:
    return (100 + PERCENT) * overlap >= PERCENT * (size_a + size_b)


class SignatureTree:
    """Connects the sets that link, given their sizes and signatures of one width.

    ``links(i, j)`` decides on two sets; ``labels`` tells sets that are known to
    be connected by equal values.
    """

    def __init__(self, sizes: Sequence[int], signatures: Sequence[int], links: Callable[[int, int], bool], labels: list | None = None):
        self.links, self.found = links, []
        self.order = sorted(range(len(sizes)), key=lambda i: (sizes[i], signatures[i]))
        first: dict = {}
        self.parent = [first.setdefault(label, i) for i, label in enumerate(labels)] if labels else list(range(len(sizes)))
        # A node: bitmap, least size, greatest size, most shingles lost to shared bits.
        level = [(signatures[i], sizes[i], sizes[i], sizes[i] - signatures[i].bit_count()) for i in self.order]
        self.levels, self.united = [level], [[True] * len(level)]
        while len(level) > 1:
            pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
            level = [
                (p[0][0] | p[1][0], p[0][1], p[1][2], max(p[0][3], p[1][3])) if len(p) == 2 else p[0] for p in pairs
            ]
            self.levels.append(level)
            self.united.append([False] * len(level))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def first(self, depth: int, node: int) -> int:
        """The component of a node's first set."""
        return self.root(self.order[node << depth])

    def is_united(self, depth: int, node: int) -> bool:
        """Whether all sets below a node are known to be connected, as far as its children tell."""
        if not self.united[depth][node]:
            below, left = self.united[depth - 1], 2 * node
            alone = left + 1 == len(below)
            joined = alone or below[left + 1] and self.first(depth - 1, left) == self.first(depth - 1, left + 1)
            self.united[depth][node] = below[left] and joined
        return self.united[depth][node]

    def within(self, depth: int, node: int) -> None:
        if depth:
            children = range(2 * node, min(2 * node + 2, len(self.levels[depth - 1])))
            for child in children:
                self.within(depth - 1, child)
            if len(children) == 2:
                self.between(depth - 1, *children)

    def between(self, depth: int, a: int, b: int) -> None:
        """Compares the sets below two nodes of one depth; a's are not larger than b's."""
        bits_a, least_a, most_a, lost_a = self.levels[depth][a]
        bits_b, least_b, _, lost_b = self.levels[depth][b]
        overlap = min((bits_a & bits_b).bit_count() + min(lost_a, lost_b), most_a)
        if not may_link(least_a, least_b, overlap):
            return
        if self.is_united(depth, a) and self.is_united(depth, b) and self.first(depth, a) == self.first(depth, b):
            return
        if depth:
            width = len(self.levels[depth - 1])
            for i in range(2 * a, 2 * a + 2):
                for j in range(2 * b, min(2 * b + 2, width)):
                    self.between(depth - 1, i, j)
        elif self.links(i := self.order[a], j := self.order[b]):
            self.parent[self.root(i)] = self.root(j)
            self.found.append((i, j))

    def connect(self) -> list[tuple[int, int]]:
        """Links that connect all sets that a chain of links joins."""
        if self.order:
            self.within(len(self.levels) - 1, 0)
        return self.found


def possible_links(sizes: Sequence[int], raw: Sequence[bytes]) -> list[tuple[int, int]]:
    """Pairs that connect all sets which may link by their signatures."""
    signatures, widths = [int.from_bytes(bits, "little") for bits in raw], [8 * len(bits) for bits in raw]
    least = min(widths)

    def similar(i: int, j: int) -> bool:
        # Sets that can link have about the same size, and so signatures of about the same width.
        width = min(widths[i], widths[j])
        a, b = narrowed(signatures[i], widths[i], width), narrowed(signatures[j], widths[j], width)
        # A bit that only one of the two has stands for a shingle that only it has.
        return may_link(sizes[i], sizes[j], min(sizes[i] - (a & ~b).bit_count(), sizes[j] - (b & ~a).bit_count()))

    return SignatureTree(sizes, [narrowed(s, w, least) for s, w in zip(signatures, widths, strict=True)], similar).connect()


def exact_links(sets: list[np.ndarray], labels: list | None = None) -> list[tuple[int, int]]:
    """Pairs that connect all sets with a similarity of PERCENT or more."""
    sizes = [len(s) for s in sets]
    width = 8 * width_for(max(sizes))

    def similar(i: int, j: int) -> bool:
        return may_link(sizes[i], sizes[j], len(np.intersect1d(sets[i], sets[j], assume_unique=True)))

    return SignatureTree(sizes, [signature(s, width) for s in sets], similar, labels).connect()


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def hot_shingles(docs: DataFrame) -> np.ndarray:
    """The hashes of at most HOT shingles, the most frequent ones, sorted.

    Each batch reports what at least HOT_IN_BATCH of its documents hold. The
    order of shingles only decides how many sets meet, so these counts are enough.
    """
    ship_by_value(sys.modules[__name__])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= HOT_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often]), pa.array(counts[often])], ["hash", "n"])

    counts = texts_of(docs).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return np.sort([r.hash for r in counts.orderBy(F.desc("n"), "hash").limit(HOT).select("hash").collect()]).astype(np.int64)


def is_among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def described_sets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, set_id, size, signature, and the shingles of which a linked set has one."""
    hot = docs.sparkSession.sparkContext.broadcast(hot_shingles(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                hashes = shingle_set(text.as_py())
                size = len(hashes)
                late = is_among(hashes, hot.value)
                first = np.concatenate([hashes[~late], hashes[late]])[: size - -(-PERCENT * size // 100) + 1]
                width = width_for(size)
                rows.append((set_id(hashes), size, signature(hashes, width).to_bytes(width // 8, "little"), first))
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "set_id", "size", "signature", "first"])

    schema = "doc_id long, set_id long, size long, signature binary, first array<long>"
    return texts_of(docs).mapInArrow(describe, schema)


def set_id(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).view(np.int64))


def clusters(described: DataFrame) -> DataFrame:
    """(set_id, cluster) of all sets that may link with another; linked sets share a cluster."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for members in batch.column(0):
                ids, sizes, signatures = zip(*(m.values() for m in members.as_py()), strict=True)
                links |= {(ids[i], ids[j]) for i, j in possible_links(sizes, signatures)}
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    shared = described.select(F.explode("first").alias("shingle"), "set_id").repartition("shingle").distinct()
    groups = shared.groupBy("shingle").agg(F.min("set_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = saved(shared.join(groups, "shingle"), "shared-shingles")
    known = described.groupBy("set_id").agg(F.first("size").alias("size"), F.first("signature").alias("signature"))
    small = met.filter(F.col("n") <= SMALL_GROUP).groupBy("shingle").agg(F.sort_array(F.collect_list("set_id")).alias("ids"))
    # Near copies meet at many shingles; each different group is compared once.
    different = small.select("ids").distinct().select(F.xxhash64("ids").alias("ids"), F.explode("ids").alias("set_id"))
    members = different.join(known, "set_id").groupBy("ids")
    members = members.agg(F.collect_list(F.struct("set_id", "size", "signature")).alias("members"))
    links = members.select("members").mapInArrow(compare, "a long, b long")
    # With the frequent shingles last, sets meet in large groups only where most of each set is common.
    links = links.union(met.filter(F.col("n") > SMALL_GROUP).select("a", F.col("set_id").alias("b")))
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def links_in_groups(members: DataFrame) -> DataFrame:
    """Links (a, b) of the sets (key, cluster, set_id, label, hashes) that share a key and a cluster."""

    def compare(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["set_id"].to_numpy(), table["cluster"].to_numpy()))
        table = table.take(pa.array(order))
        ids, own = table["set_id"].to_numpy(), table["cluster"].to_numpy()
        different = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (own[1:] != own[:-1])))
        labels, hashes, a, b = table["label"], table["hashes"], [], []
        for part in np.split(different, np.flatnonzero(np.diff(own[different])) + 1):
            sets = [hashes[i].values.to_numpy() for i in part.tolist()]
            for i, j in exact_links(sets, [labels[i].as_py() for i in part.tolist()]):
                a.append(ids[part[i]])
                b.append(ids[part[j]])
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return members.groupBy("key").applyInArrow(compare, "a long, b long")


def set_links(members: DataFrame) -> DataFrame:
    """Links that connect all linked sets of each cluster; ``members`` has cluster, set_id and hashes."""
    size = F.size("hashes")
    totals = members.groupBy("cluster").agg(F.sum(size).alias("total"))
    sized = saved(members.join(totals, "cluster").withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES)), "clusters")
    tasks = max(1, math.ceil((sized.agg(F.sum(size)).first()[0] or 0) / BLOCK_SHINGLES))
    columns = "key", "cluster", "set_id", F.col("set_id").alias("label"), "hashes"
    # Many small clusters fill a task together.
    small = sized.filter("blocks = 1").withColumn("key", F.pmod(F.xxhash64("cluster"), F.lit(tasks)))
    links = links_in_groups(small.select(*columns))
    large = sized.filter("blocks > 1")
    if large.isEmpty():
        return links
    dealt = large.withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(DEALS))))
    block = F.pmod(F.xxhash64("set_id", "deal"), F.col("blocks"))
    found = saved(links_in_groups(dealt.withColumn("key", F.xxhash64("cluster", "deal", block)).select(*columns)), "block-links")
    return links.union(found).union(left_over_links(large, found))


def left_over_links(large: DataFrame, found: DataFrame) -> DataFrame:
    """Links of the sets outside their cluster's largest component, compared with all of the cluster."""
    known = connected_components(found).select(F.col("node").alias("set_id"), "component")
    sets = saved(large.join(known, "set_id", "left").withColumn("label", F.coalesce("component", "set_id")), "labelled-sets")
    counts = sets.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("hashes")).alias("held"))
    held = counts.groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("held").alias("all"))
    main = held.join(counts.withColumnRenamed("label", "main"), ["cluster", "main"])
    rest = main.select("cluster", "main", F.ceil((F.col("all") - F.col("held")) / BLOCK_SHINGLES).alias("parts")).filter("parts > 0")
    placed = sets.join(rest, "cluster")
    part, block = F.pmod(F.xxhash64("set_id", F.lit("part")), F.col("parts")), F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    every = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), block.alias("block"))
    left = placed.filter("label <> main")
    left = left.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    keyed = every.unionByName(left).withColumn("key", F.xxhash64("cluster", "part", "block"))
    return links_in_groups(keyed.select("key", "cluster", "set_id", "label", "hashes"))


def hashed_sets(docs: DataFrame) -> DataFrame:
    """(set_id, hashes) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([set_id(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "hashes"])

    return texts_of(docs).mapInArrow(run, "set_id long, hashes array<long>")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    described = saved(described_sets(docs), "shingle-sets")
    full = described.filter("size > 0 and doc_id is not null")
    owners = full.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    wanted = saved(clusters(full).join(owners, "set_id"), "shingle-clusters")
    texts = docs.join(wanted.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    sets = hashed_sets(texts).dropDuplicates(["set_id"]).join(wanted.select("set_id", "cluster"), "set_id")
    linked = connected_components(set_links(sets)).select(F.col("node").alias("set_id"), "component")
    placed = saved(owners.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "set-groups")
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(ids, "component").select("set_id", "component_id")
    alone = described.filter("size = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    together = full.join(groups, "set_id").unionByName(alone)
    return together.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def document_similar_groups(spark, folder: str) -> DataFrame:
    """For every document: how many shingles it has and the group of similar documents it belongs to."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
