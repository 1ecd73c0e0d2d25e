"""Connected components of a graph given as a table of links.

Alternates two steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014): every node links its larger neighbours, then its smaller
ones, to the smallest node it knows. Long chains shrink fast, so the number of
rounds grows with the logarithm of the longest chain. The links of each round
are written to the shared work folder, which keeps plans short and lets a run
survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factflow.session import new_run_dir


def _smallest(links: DataFrame) -> DataFrame:
    """(high, low) links with each ``high`` joined to ``m``, the smallest of it and its ``low`` ends."""
    least = links.groupBy("high").agg(F.min("low").alias("low")).select("high", F.least("high", "low").alias("m"))
    return links.join(least, "high")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of two columns of one ordered type.

    ``component`` is the smallest node that can be reached. Links with a null
    end say nothing and are left out; a node linked only to itself is its own
    component.
    """
    spark = links.sparkSession
    first, second = links.columns
    ends = links.select(F.col(first).alias("x"), F.col(second).alias("y")).filter("x is not null and y is not null")

    def stored(table: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "component-links")
        table.distinct().write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    def mark(table: DataFrame) -> tuple:
        """Tells whether two sets of links are the same."""
        return tuple(table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first())

    state = stored(ends.select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low")))
    alone = state.filter("high = low").select("high", "low")
    state = state.filter("high > low")
    before = None
    while (now := mark(state)) != before:
        before = now
        both = state.union(state.select("low", "high"))
        larger = _smallest(both).filter("low > high").select(F.col("low").alias("high"), F.col("m").alias("low"))
        larger = stored(larger.filter("high > low"))
        smaller = _smallest(larger)
        state = stored(
            smaller.select(F.col("low").alias("high"), F.col("m").alias("low")).filter("high > low")
            .union(smaller.select("high", F.col("m").alias("low")))
        )
    roots = state.select(F.col("low").alias("high"), "low").union(alone)
    found = state.union(roots).groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
    return found
