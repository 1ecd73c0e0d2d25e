"""Removes personal numbers that are no longer in use from a stored table of call records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factflow.session import new_run_dir

# Where records hold personal numbers: the struct and its field.
PERSONAL_NUMBERS = (("cliente", "cpf"), ("atendimento", "telefoneDiscado"))


def expire_numbers(records: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``records`` without the client and phone numbers last received before ``cutoff``.

    Every record stays, and a number is removed from all its records or from
    none. A record received since the cutoff keeps its numbers, so only older
    records are looked up, among the numbers that are still in use.
    """
    recent = F.coalesce(F.col("received_at") >= F.lit(cutoff), F.lit(False))
    old, kept = records.where(~recent), records.where(recent)
    for group, field in PERSONAL_NUMBERS:
        number = F.col(f"{group}.{field}")
        in_use = kept.select(number.alias("number_in_use")).distinct()
        joined = old.join(in_use, number == F.col("number_in_use"), "left")
        old = joined.withColumn(group, F.col(group).withField(field, F.col("number_in_use"))).drop("number_in_use")
    return kept.unionByName(old)


def expire_stored_numbers(spark: SparkSession, path: str, cutoff: dt.datetime) -> DataFrame:
    """Replaces the table of records at ``path`` by itself without expired numbers.

    The new table is complete in the shared work folder before the stored one
    is replaced, so a run that stops there can be finished from it, and one
    that stops earlier has changed nothing. A second run changes nothing.
    """
    staged = new_run_dir(spark, "without-expired-numbers")
    stored = spark.read.parquet(path)
    expire_numbers(stored, cutoff).write.parquet(staged)
    spark.read.schema(stored.schema).parquet(staged).write.mode("overwrite").parquet(path)
    return spark.read.schema(stored.schema).parquet(path)
