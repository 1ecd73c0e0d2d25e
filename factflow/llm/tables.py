"""Shared pieces of the corpus operators: saved intermediate tables and row wrapping.

Intermediate tables are written as Parquet under the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs a re-read and not a
recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factflow.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def wrapped(df: DataFrame, **computed: Column) -> DataFrame:
    """Each row as one struct column ``row`` beside computed columns.

    Whatever names the input's columns have, they cannot clash with the
    computed ones. ``select("row.*")`` gives the original rows back.
    """
    return df.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in computed.items()))
