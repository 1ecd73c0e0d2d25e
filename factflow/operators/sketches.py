"""Approximate answers with bounded memory, and random samples of call records.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna sketch (``percentile_approx``); both merge
partial sketches before the shuffle, so memory per group is fixed whatever
its size. Heavy hitters combine per-partition candidates with a Count-Min
sketch that Spark builds as an ordinary aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factflow.operators.calls import call_view

# Relative standard error of the distinct-count sketches: 1%, so a 5% error
# is five standard errors away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_clients_daily(calls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients per UTC day, from a fixed-size sketch per day."""
    v = call_view(calls, ["day", "client"], valid_time=True, not_null=["client"])
    return v.groupBy("day").agg(F.approx_count_distinct("client", rsd).cast("long").alias("clients"))


def approx_distinct_protocols_by_operator(calls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct protocols each agent handled over all records."""
    v = call_view(calls, ["operator", "protocol"], not_null=["operator", "protocol"])
    return v.groupBy("operator").agg(F.approx_count_distinct("protocol", rsd).cast("long").alias("protocols"))


def approx_duration_percentiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per agent: calls with a valid duration, and approximate median and 90th percentile."""
    v = call_view(calls, ["operator", "duration_s"], not_null=["operator", "duration_s"], distinct=True)
    return v.groupBy("operator").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("duration_s", [0.5, 0.9], accuracy).alias("p"),
    ).select("operator", "calls", F.col("p")[0].cast("long").alias("p50"), F.col("p")[1].cast("long").alias("p90"))


def add_to_summary(counts: dict[str, int], more: dict[str, int], capacity: int) -> dict[str, int]:
    """Misra-Gries summary of at most ``capacity`` keys: a key with more than one in ``capacity`` of all rows stays in it.

    If there are more keys, the count of the first one to go is taken off those that stay.
    """
    both = {key: counts.get(key, 0) + more.get(key, 0) for key in counts.keys() | more.keys()}
    if len(both) <= capacity:
        return both
    ranked = sorted(both.items(), key=lambda kv: (-kv[1], kv[0]))
    cut = ranked[capacity][1]
    return {key: n - cut for key, n in ranked[:capacity]}


def _local_candidates(capacity: int):
    def candidates(batches):
        import pandas as pd

        counts: dict[str, int] = {}
        for pdf in batches:
            counts = add_to_summary(counts, pdf["key"].value_counts().to_dict(), capacity)
        yield pd.DataFrame({"key": sorted(counts)}, dtype="object")

    return candidates


def heavy_hitters(keys: DataFrame, k: int = 20, eps: float = 0.0005, delta: float = 0.001, seed: int = 17) -> DataFrame:
    """The ``k`` most frequent values of column ``key`` with over-estimated counts.

    Candidates come from a summary of fixed size for each partition, which
    has every key holding more than ``eps`` of its rows; a key holding more
    than ``eps`` of all rows must do so in some partition, so it is never missed.
    Counts come from a Count-Min sketch of ``ceil(e / eps)`` columns and
    ``ceil(ln(1 / delta))`` rows, built with one partial aggregation: an
    estimate is never below the true count and, with probability
    ``1 - delta``, at most ``eps`` times the row count above it. The sketch's
    size depends only on ``eps`` and ``delta``, so joining it to the
    candidates by broadcast is safe at any data size.
    """
    width = math.ceil(math.e / eps)
    depth = math.ceil(math.log(1 / delta))
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(seed + i), F.col("key")), F.lit(width)).alias("col"))
            for i in range(depth)
        ]
    )
    sketch = keys.select(F.explode(cells).alias("c")).select("c.*").groupBy("row", "col").agg(F.count(F.lit(1)).alias("n"))
    candidates = keys.mapInPandas(_local_candidates(max(k, math.ceil(1 / eps))), "key string").distinct()
    estimates = (
        candidates.select("key", F.explode(cells).alias("c"))
        .select("key", "c.*")
        .join(F.broadcast(sketch), ["row", "col"], "left")
        .groupBy("key")
        .agg(F.min(F.coalesce(F.col("n"), F.lit(0))).alias("estimate"))
    )
    rank = F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col("key")))
    return estimates.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def heavy_hitter_clients(calls: DataFrame, k: int = 20) -> DataFrame:
    """Clients calling most often, with counts never below the truth, over distinct records."""
    v = call_view(calls, ["client"], not_null=["client"], distinct=True)
    top = heavy_hitters(v.select(F.col("client").alias("key")), k=k)
    return top.select(F.col("key").alias("client"), F.col("estimate").cast("long").alias("calls"))


def sampled_daily_counts(calls: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Daily volume estimated from a Bernoulli sample of rows with a valid time.

    Each row, copies included, is kept independently with probability
    ``fraction``; the estimate is kept rows divided by ``fraction``. The same
    seed over the same files gives the same sample.
    """
    v = call_view(calls, ["day"], valid_time=True)
    kept = v.sample(withReplacement=False, fraction=fraction, seed=seed)
    return kept.groupBy("day").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("estimate"))


def stratified_sample(df: DataFrame, groups: list[str], id_col: str, per_group: int, seed: int = 42, salts: int = 16) -> DataFrame:
    """Up to ``per_group`` rows per group, uniformly at random without replacement.

    Rows are ranked by a seeded hash of their id, a fixed random order; the
    sample is each group's lowest-ranked rows. Groups are first split into
    ``salts`` pieces by that hash and each piece keeps its own lowest ranks,
    so a hot group is cut down in parallel before one task sees it.
    """
    r = F.xxhash64(F.lit(seed), F.col(id_col))
    ranked = df.withColumn("_r", r).withColumn("_salt", F.pmod(F.col("_r"), F.lit(salts)))
    first = ranked.withColumn(
        "_n", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy("_r", id_col))
    ).where(F.col("_n") <= per_group)
    final = first.withColumn(
        "_n", F.row_number().over(Window.partitionBy(*groups).orderBy("_r", id_col))
    ).where(F.col("_n") <= per_group)
    return final.drop("_r", "_salt", "_n")


def stratified_sample_records(calls: DataFrame, per_group: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``per_group`` random distinct records per UTC day and agent, for review."""
    v = call_view(calls, ["day", "operator", "record_id"], valid_time=True, not_null=["operator"], distinct=True)
    return stratified_sample(v.select("day", "operator", "record_id"), ["day", "operator"], "record_id", per_group, seed)
