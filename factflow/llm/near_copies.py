"""Near-duplicate documents by SimHash fingerprints and the pigeonring principle.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of
the text's 3-word shingles have it set. Documents link when their fingerprints
differ in at most MAX_BITS bits, and linked documents form groups.

Candidates come from the pigeonring principle (Qin and Xiao, VLDB 2018): lay
the fingerprint's segments on a ring. If two fingerprints differ in at most d
of n segments' bits, there is a segment from which every chain of l consecutive
segments differs in at most l * d / n bits. With 8 segments and 3 bits such a
chain starts with two equal segments, and the next three hold one difference
at most, so one half of them is equal too. Fingerprints meet in buckets of
those equal bits, chains are checked next, and the full distance last.

Only distinct fingerprints are compared. A bucket that holds more than
BUCKET_SIZE of them, as many variants of one text do, is divided by a quarter
of its open bits in each of four ways; with at most three differences one of
the quarters is equal, so no link is lost. Buckets report only the links that
connect their groups, never all pairs.

Defined cases: null and empty texts have the fingerprint 0 and link like any
other; a group's id is its smallest doc_id, null if none has one; rows that
repeat doc_id and text get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factflow.llm.tables import saved
from factflow.operators.components import connected_components
from factflow.session import ship_by_value

SHINGLE = 3
SEED = 42
MAX_BITS = 3
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
BUCKET_SIZE = 1024
_ALL = 2**64 - 1


def shingle_hashes(text: bytes) -> list[int]:
    """XXH64 of every SHINGLE consecutive lower-case words joined by spaces."""
    words = text.lower().split()
    if len(words) <= SHINGLE:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-SHINGLE].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[SHINGLE - 1 :] - 1).tolist(), strict=True)]


def fingerprint(text: bytes) -> int:
    hashes = np.array(shingle_hashes(text), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):  # bounds the memory for long texts
        part = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def bits(first: int, count: int) -> int:
    """A mask of ``count`` bits from ``first``, going round from 63 to 0."""
    mask = ((1 << count) - 1) << (first % 64)
    return (mask | mask >> 64) & _ALL


def chain_masks() -> list[tuple[int, int]]:
    """(first segment, mask of equal bits) of every way a chain can start."""
    masks = []
    for start in range(SEGMENTS):
        first = start * SEGMENT_BITS
        equal, half = bits(first, 2 * SEGMENT_BITS), 3 * SEGMENT_BITS // 2
        masks += [(start, equal | bits(first + 2 * SEGMENT_BITS + part * half, half)) for part in (0, 1)]
    return masks


def divided(mask: int) -> list[int]:
    """``mask`` with a quarter of its open bits added, in four ways."""
    still_open = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in still_open[part :: MAX_BITS + 1]) for part in range(MAX_BITS + 1)]


def links_within(prints: np.ndarray, start: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect the groups of linked fingerprints in one bucket."""
    apart = np.bitwise_xor.outer(prints, prints)
    # Differences per segment, from the chain's first segment on.
    turned = (np.arange(SEGMENTS) + start) % SEGMENTS
    budget = np.arange(1, SEGMENTS + 1) * MAX_BITS // SEGMENTS
    near, total = np.ones(apart.shape, bool), np.zeros(apart.shape, np.uint8)
    for segment, most in zip(turned, budget, strict=True):
        total += np.bitwise_count(apart >> np.uint64(segment * SEGMENT_BITS) & np.uint64(2**SEGMENT_BITS - 1))
        near &= total <= most
    np.fill_diagonal(near, True)
    label, before = np.arange(len(prints)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(near, label, len(prints)).min(axis=1)
    yield from ((i, at) for i, at in enumerate(label) if i != at)


def signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""
    ship_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [signed(fingerprint(text.as_py() or b"")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def shared_buckets(rows: DataFrame) -> DataFrame:
    """Rows (start, mask, fingerprint) with the size ``n`` of their bucket, without lone ones."""
    bucket = Window.partitionBy("start", "mask", F.col("mask").bitwiseAND(F.col("fingerprint")))
    return saved(rows.withColumn("n", F.count(F.lit(1)).over(bucket)).filter("n > 1"), "fingerprint-buckets")


def fingerprint_links(prints: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within MAX_BITS of each other."""
    if bucket_size < 2**MAX_BITS:
        raise ValueError(f"buckets with {MAX_BITS} open bits can't be divided and hold up to {2**MAX_BITS} fingerprints")
    ship_by_value(sys.modules[__name__])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = {m: [signed(x) for x in divided(m % 2**64)] for m in batch.column(1).unique().to_pylist()}
            rows = [(s, m, f) for s, mask, f in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) for m in ways[mask]]
            kinds = (pa.int32(), pa.int64(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["start", "mask", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for start, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                prints = np.sort(members.values.to_numpy())
                for i, at in links_within(prints.view(np.uint64), start):
                    a.append(prints[i])
                    b.append(prints[at])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    chains = F.array(*(F.struct(F.lit(s).alias("start"), F.lit(signed(m)).cast("long").alias("mask")) for s, m in chain_masks()))
    rows = shared_buckets(prints.select(F.explode(chains).alias("c"), "fingerprint").select("c.*", "fingerprint"))
    found = []
    while True:
        small = rows.filter(F.col("n") <= bucket_size)
        buckets = small.groupBy("start", "mask", F.col("mask").bitwiseAND(F.col("fingerprint")))
        members = buckets.agg(F.collect_list("fingerprint").alias("members"))
        found.append(members.select("start", "members").mapInArrow(compare, "a long, b long"))
        large = rows.filter(F.col("n") > bucket_size).select("start", "mask", "fingerprint")
        if large.isEmpty():
            break
        # Different divisions can lead to the same mask.
        rows = shared_buckets(large.mapInArrow(divide, "start int, mask long, fingerprint long").distinct())
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, fingerprint (signed long) and component_id, its group's smallest doc_id."""
    marked = saved(fingerprints(docs), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(prints.select("fingerprint")))
    linked = linked.select(F.col("node").alias("fingerprint"), "component")
    placed = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    placed = saved(placed, "fingerprint-groups")
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies: that with the smallest doc_id.

    Rows without a doc_id cannot be told apart and all stay.
    """
    dropped = near_copy_groups(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(saved(dropped, "near-copies"), "doc_id", "left_anti")


def document_near_copies(spark, folder: str) -> DataFrame:
    """For every document: its fingerprint in hexadecimal and the group of near copies it belongs to."""
    groups = near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
