"""The published daily datasource: a Parquet table partitioned by UTC day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factflow.operators.rollup import ROLLUP_KEY


def write_day_partitions(rollup: DataFrame, path: str) -> None:
    """Publish a rollup under ``path``, replacing only the days it contains.

    Dynamic partition overwrite swaps in each day present in ``rollup`` whole
    and leaves every other day folder untouched, so rerunning the same load
    gives the same table. The rebalance hint clusters rows by day for few
    files per day while letting adaptive execution split an oversized day.
    """
    (
        rollup.hint("rebalance", ROLLUP_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ROLLUP_KEY)
        .parquet(path)
    )


def read_published(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The published table with ``segment_day`` typed as a date and columns in order."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(F.col(ROLLUP_KEY).cast("date").alias(ROLLUP_KEY), *[F.col(f"`{c}`") for c in columns if c != ROLLUP_KEY])
