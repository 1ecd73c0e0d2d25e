"""Reading the delivered tables and the spec table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factflow.spec import FactSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a delivery folder, read lazily with pushdown."""
    return spark.read.parquet(table_path(base_dir, name))


def load_spec(spark: SparkSession, base_dir: str, fact_name: str) -> FactSpec:
    """The spec named ``fact_name`` from the spec table.

    Specs are configuration: one short JSON text each, fetched by name.
    """
    rows = (
        read_table(spark, base_dir, "fact_specs")
        .where(F.col("fact_name") == fact_name)
        .select("spec_json")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise KeyError(f"expected one spec named {fact_name!r}, found {len(rows)}")
    return FactSpec.from_json(rows[0]["spec_json"])
