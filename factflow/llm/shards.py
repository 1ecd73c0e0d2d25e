"""A reproducible shuffle of all rows into equal shards, with computable places.

Every row gets a global row number; a keyed Feistel permutation of those
numbers gives its place in the shuffled order, and place modulo the number of
shards its shard. Shard sizes differ by at most one row. Given a row number,
``shuffled_place`` computes shard and slot without looking at other rows.

The permutation works on a grid of a x b cells, the smallest near-square one
that holds all rows, alternately adding a hash of one coordinate to the other.
Places beyond the last row are walked on until they fall inside, at most as
often as there are such places.

Defined cases: a null text has size 16 and the checksum of an empty text; rows
with equal doc_id are numbered by size and checksum; a null doc_id comes
first; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factflow.llm.tables import saved

SHARDS = 40
SEED = 20240
# Rows are numbered within this many hash buckets, one after the other. It is
# part of the numbering, so it is the same for every input size.
BUCKETS = 4096
ROUNDS = 4
# Fixed bytes a row takes besides its text.
ROW_OVERHEAD = 16


def grid(rows: int) -> tuple[int, int]:
    """Sides of a near-square grid with few more cells than ``rows``."""
    side = max(1, math.isqrt(max(0, rows - 1)) + 1)
    a = min(range(side, side + 64), key=lambda x: -rows % x)
    return a, max(1, -(-rows // a))


def shuffled_place(row_number: Column, rows: int, seed: int = SEED) -> Column:
    """Where the permutation of 0..rows-1 puts ``row_number``."""
    a, b = grid(rows)

    def turned(x: Column, by: Column, key: Column, size: int) -> Column:
        return (x + F.pmod(F.xxhash64(by, key), F.lit(size))) % F.lit(size)

    def one_round(cell: Column, key: Column) -> Column:
        x = turned(cell["x"], cell["y"], key, a)
        return F.struct(x.alias("x"), turned(cell["y"], x, key, b).alias("y"))

    def permuted(n: Column) -> Column:
        start = F.struct(F.floor(n / F.lit(b)).cast("long").alias("x"), (n % F.lit(b)).alias("y"))
        keys = F.array(*(F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)))
        return F.aggregate(keys, start, one_round, lambda cell: cell["x"] * F.lit(b) + cell["y"])

    def walk(n: Column, _: Column) -> Column:
        return F.when(n < rows, n).otherwise(permuted(n))

    outside = a * b - rows
    if not outside:
        return permuted(row_number)
    # One step is always taken; further ones only while the place is outside.
    steps = F.sequence(F.lit(1), F.lit(outside))
    return F.transform(
        F.array(permuted(row_number)), lambda n: F.when(n < rows, n).otherwise(F.aggregate(steps, n, walk))
    )[0]


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``row_number`` from 0, and how many there are.

    Rows are numbered bucket by bucket, buckets being hashes of the first
    order column, so that no task sorts more than a bucket.
    """
    placed = saved(rows.withColumn("bucket", F.pmod(F.xxhash64(order[0]), F.lit(BUCKETS)).cast("int")), "row-buckets")
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = saved(sizes.select("bucket", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "row-firsts")
    total = firsts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(*order)) - 1
    ranked = placed.withColumn("rank", within).join(F.broadcast(firsts.drop("n")), "bucket")
    return ranked.withColumn("row_number", F.col("first") + F.col("rank")).drop("bucket", "rank", "first"), total


def shard_rows(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, size, text_crc32, row_number, shard and slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    rows, total = numbered(slim, ["doc_id", "size", "text_crc32"])
    place = shuffled_place(F.col("row_number"), total, seed).alias("place")
    return rows.select("*", place).select(
        "doc_id", "size", "text_crc32", "row_number",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark, folder: str) -> DataFrame:
    """The shard and slot of every document, shards holding equally many rows."""
    placed = shard_rows(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
