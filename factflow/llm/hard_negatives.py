"""Hard negatives for contrastive training: close vectors with another label.

For each anchor vector, the closest vectors of its own label are its positives.
A hard negative of a positive has another label and scores almost as high as
the positive, but not higher: such a higher one may be a mislabelled positive.
Scores are inner products of components scaled to integers, so they are exact.

A search by LEMP (Teflioudi and others, "LEMP: Fast Retrieval of Large Entries
in a Matrix Product", SIGMOD 2015) finds the vectors above a least score. Rows
lie in buckets of similar length, each with its rows sorted by every
coordinate. A least score, divided by the anchor's and the bucket's greatest
length, is a least cosine. It bounds the angle between the vectors and with it
each coordinate, so for the anchor's largest coordinates only a range of each
sorted list is feasible. Rows in all those ranges are candidates, and their
scores are computed. The least score rises while better rows are found.

Rows and anchors are dealt into blocks of bounded size, and each pair of blocks
is searched in one task, so no task holds all rows or all anchors.

Defined cases: rows with a null id, label or vector, or with a null or
non-finite component, take no part; of rows that repeat an id, the one with the
smallest label and vector counts; missing components of shorter vectors are
zero; ties go to the smaller id; a positive with a negative score has no
negatives; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factflow.llm.tables import saved
from factflow.session import ship_by_value

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
FOCUS = 4
BUCKET_ROWS = 1024
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4096


@dataclass
class Bucket:
    """Rows of one label and of similar length, with their order by each coordinate."""

    label: int
    ids: np.ndarray
    vectors: np.ndarray
    longest: float
    directions: np.ndarray
    order: np.ndarray
    ordered: np.ndarray


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` doubles; missing components are zero."""
    column = vectors.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return filled


def width_of(*tables: pa.Table) -> int:
    return max((len(v) for t in tables for v in t["vector"]), default=0)


def buckets(rows: pa.Table, width: int) -> list[Bucket]:
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)
    lengths = np.linalg.norm(vectors, axis=1)
    found = []
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        own = own[np.argsort(-lengths[own])]
        for part in np.split(own, range(BUCKET_ROWS, len(own), BUCKET_ROWS)):
            directions = vectors[part] / np.maximum(lengths[part], 1)[:, None]
            order = np.argsort(directions, axis=0).T
            ordered = np.take_along_axis(directions.T, order, axis=1)
            found.append(Bucket(label, ids[part], vectors[part], lengths[part[0]], directions, order, ordered))
    return found


def candidates(bucket: Bucket, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
    """Rows of the bucket that may score at least ``least`` with the anchor."""
    if least <= 0:
        return slice(None)
    cosine = least / max(length * bucket.longest, 1e-9)
    if cosine > 1 + 1e-9:
        return np.zeros(0, np.int64)
    apart = math.acos(min(cosine, 1))
    focus = np.argpartition(-np.abs(anchor), min(FOCUS, len(anchor) - 1))[:FOCUS]
    angles = np.arccos(np.clip(anchor[focus] / length, -1, 1))
    low, high = np.cos(np.minimum(angles + apart, np.pi)) - 1e-9, np.cos(np.maximum(angles - apart, 0)) + 1e-9
    ranges = [
        (np.searchsorted(bucket.ordered[f], a, "left"), np.searchsorted(bucket.ordered[f], b, "right"))
        for f, a, b in zip(focus, low, high, strict=True)
    ]
    narrowest = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
    rows = bucket.order[focus[narrowest], slice(*ranges[narrowest])]
    values = bucket.directions[rows[:, None], focus]
    return rows[((values >= low) & (values <= high)).all(axis=1)]


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores with their ids; ties go to the smaller id."""
    if len(scores) > most:
        near = scores >= np.partition(scores, -most)[-most]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def search(
    parts: list[Bucket], anchor: np.ndarray, anchor_id: int, ranges: np.ndarray, most: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each (lowest, highest) of ``ranges``, the best ``most`` rows with a score between them."""
    length = float(np.linalg.norm(anchor))
    found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ranges]
    least = ranges[:, 0].copy()
    for bucket in parts:
        rows = candidates(bucket, anchor, length, least.min())
        scores, ids = bucket.vectors[rows] @ anchor, bucket.ids[rows]
        for i, (lowest, highest) in enumerate(ranges):
            fits = (scores >= max(lowest, least[i])) & (scores <= highest) & (ids != anchor_id)
            if fits.any():
                found[i] = best(np.append(found[i][0], scores[fits]), np.append(found[i][1], ids[fits]), most)
                if len(found[i][0]) == most:
                    least[i] = max(lowest, found[i][0][-1])
    yield from found


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with whole-numbered components."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    taken = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    columns = taken.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    return columns.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def in_blocks(rows: DataFrame, anchors: DataFrame, find, schema: str) -> DataFrame:
    """``find(rows, anchors)`` for every pair of a block of rows and a block of anchors.

    ``rows`` has a column ``block``, numbered from 0; blocks of anchors are dealt here.
    """
    parts = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    blocks = rows.agg(F.max("block")).first()[0] or 0
    left = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = anchors.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int"))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
    keys = "block", "part"
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(find, schema)


def mine(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id, label, embedding).

    ``is_anchor`` is a condition on vec_id. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.
    """
    ship_by_value(sys.modules[__name__])
    vectors = saved(usable_vectors(rows), "vectors")
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # Blocks of similar length; ids part rows of equal length.
    dealt = vectors.withColumn("length", length).repartitionByRange(blocks, "length", "vec_id").drop("length")
    dealt = saved(dealt.withColumn("block", F.spark_partition_id()), "vector-blocks")
    anchors = dealt.filter(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    def positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width = width_of(rows, anchors)
        parts = buckets(rows, width)
        every = np.array([[-np.inf, np.inf]])
        found = []
        for anchor_id, label, anchor in zip(
            anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"], width), strict=True
        ):
            for scores, ids in search([b for b in parts if b.label == label], anchor, anchor_id, every, POSITIVES):
                found += [(anchor_id, i, int(s)) for s, i in zip(scores, ids, strict=True)]
        return table(found, ["anchor_id", "positive_id", "positive_score"])

    def negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width = width_of(rows, anchors)
        parts = buckets(rows, width)
        found = []
        for anchor_id, label, own, anchor in zip(
            anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(),
            matrix(anchors["vector"], width), strict=True,
        ):
            ranges = np.array([(-(-p["positive_score"] * LEAST_PERCENT // 100), p["positive_score"]) for p in own], float)
            others = search([b for b in parts if b.label != label], anchor, anchor_id, ranges, NEGATIVES)
            for p, (scores, ids) in zip(own, others, strict=True):
                found += [(anchor_id, p["positive_id"], i, p["positive_score"], int(s)) for s, i in zip(scores, ids, strict=True)]
        return table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def first(df: DataFrame, most: int, *keys: str, score: str, other: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    close = in_blocks(dealt, anchors, positives, "anchor_id long, positive_id long, positive_score long")
    close = first(close, POSITIVES, "anchor_id", score="positive_score", other="positive_id").filter("positive_score >= 0")
    lists = close.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = saved(anchors.join(lists, "anchor_id"), "anchors")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = in_blocks(dealt, paired, negatives, schema)
    hard = first(hard, NEGATIVES, "anchor_id", "positive_id", score="negative_score", other="negative_id")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of whole numbers as an Arrow table."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.table([pa.array(column) for column in columns], names)
