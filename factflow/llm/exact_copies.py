"""Exact duplicate documents, with very frequent texts resolved before the shuffle.

Texts are equal when they are identical after every run of ASCII white space
becomes one space. A Misra-Gries summary finds the digests that may make up a
large share of the corpus; their exact group sizes and winners, at most
``capacity`` rows, are broadcast and settle those rows where they are read.
All other digests have small groups and go through an ordinary shuffle.

Defined cases: a null text counts as an empty text; rows that repeat both
doc_id and text report the same result; a null doc_id never wins against a
filled one; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factflow.llm.tables import saved, wrapped
from factflow.session import ship_by_value

# A text that makes up more than one in CAPACITY of all rows is always found
# by the summary; the broadcast table has at most this many rows.
CAPACITY = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def shrink(counts: dict[bytes, int], capacity: int) -> dict[bytes, int]:
    """Misra-Gries reduction: subtract the (capacity+1)-th count, keep what stays positive."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {digest: n - cut for digest, n in counts.items() if n > cut}


def summarise(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """One Misra-Gries summary of a partition of (digest, n) rows."""
    counts: Counter = Counter()
    for batch in batches:
        part: Counter = Counter()
        for digest, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            part[digest] += n
        counts = Counter(shrink(counts + part, capacity))
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts.keys()), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"]
    )


def frequent_texts(digests: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(digest, keep_id, group_size) of at most ``capacity`` digests, all frequent ones included."""
    ship_by_value(sys.modules[__name__])

    def summary(batches):
        return summarise(batches, capacity)

    schema = "digest binary, n long"
    parts = digests.select("digest", F.lit(1).cast("long").alias("n")).mapInArrow(summary, schema)
    fan_in = max(1, math.isqrt(digests.rdd.getNumPartitions()))
    merged = parts.repartition(fan_in).mapInArrow(summary, schema).repartition(1).mapInArrow(summary, schema)
    candidates = saved(merged, "frequent-candidates").select("digest")
    exact = digests.join(F.broadcast(candidates), "digest").groupBy("digest")
    return exact.agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")


def copy_groups(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Per document: doc_id, digest, keep_id (smallest doc_id of its equal texts), group_size, kept."""
    digests = saved(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    winners = saved(frequent_texts(digests, capacity), "frequent-texts")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.filter("group_size is null").select(
        "doc_id", "digest", F.min("doc_id").over(group).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    frequent = marked.filter("group_size is not null").select(rest.columns)
    return frequent.unionByName(rest).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The documents without repeated texts: of equal texts the row with the smallest doc_id stays."""
    keyed = wrapped(docs, doc_id=F.col("doc_id"), digest=text_digest(F.col("text")))
    winners = saved(frequent_texts(saved(keyed.select("doc_id", "digest"), "text-digests"), capacity), "frequent-texts")
    left = keyed.join(F.broadcast(winners), "digest", "left").filter("keep_id is null or doc_id = keep_id")
    order = Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).filter("place = 1").select("row.*")


def document_copies(spark, folder: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group and its text's digest."""
    groups = copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)
