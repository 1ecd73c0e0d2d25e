"""Turns a corpus of documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder), where ``folder`` holds the
corpus tables. Its result is written before the next stage reads it, so a
stopped run costs one stage at most. All stages but the last keep the columns
of ``docs`` and drop documents; the last returns one row per packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factflow.llm import benchmark_scan, exact_copies, near_copies, packing, quality
from factflow.llm.tables import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops exact copies."""
    return exact_copies.drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops near copies."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return benchmark_scan.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in ``folder`` taken through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
