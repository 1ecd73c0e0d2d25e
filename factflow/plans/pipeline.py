"""The fact pipeline: build a fact by its spec, export it, publish its daily rollup.

``build -> export`` and ``build -> typed dimensions -> rollup -> publish`` are
the two branches of a run. Every step is a DataFrame transformation; the
only actions are the writes, and what a caller gets back is read from
storage, so results reflect what was actually written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factflow.functions.jsontext import embed_json_strings
from factflow.operators.project import dimension_columns, project_fact
from factflow.operators.rollup import ROLLUP_KEY, observe_time_audit, rollup_daily_count
from factflow.sinks.ndjson import write_ndjson
from factflow.sinks.published import read_published, write_day_partitions
from factflow.sources import landing
from factflow.spec import FactSpec


def rollup_columns(spec: FactSpec) -> list[str]:
    """Columns of a published rollup: day, midnight, the grouping columns, count."""
    return [ROLLUP_KEY, "__time", *[d.name for d in spec.group_dimensions], "count"]


def export_fact(fact: DataFrame, path: str, embed: Sequence[str] = (), compression: str = "gzip") -> None:
    """Write a fact as compressed NDJSON, one object per line, nulls left out.

    Text columns named in ``embed`` that hold exactly one JSON object or array
    are written as nested JSON; all other text is escaped as a string.
    """
    write_ndjson(fact.withColumns({name: embed_json_strings(F.col(name)) for name in embed}), path, compression=compression)


def typed_for_rollup(fact: DataFrame, spec: FactSpec, load_time: dt.datetime | None = None) -> DataFrame:
    """Typed dimensions plus the event time a rollup needs; a spec without a time column takes ``load_time``."""
    typed = dimension_columns(fact, spec)
    if spec.time_dimension is None:
        if load_time is None:
            raise ValueError(f"spec {spec.name!r} has no time column; pass a load time")
        stamp = load_time if load_time.tzinfo else load_time.replace(tzinfo=dt.timezone.utc)
        typed = typed.withColumn("event_time", F.timestamp_seconds(F.lit(int(stamp.timestamp()))))
    return typed


@dataclass
class PublishResult:
    path: str
    input_rows: int
    left_out: int


def publish_rollup(
    fact: DataFrame, spec: FactSpec, path: str, load_time: dt.datetime | None = None
) -> PublishResult:
    """Roll a fact up by UTC day and publish it partitioned by day.

    Rows without a valid time are left out of the rollup and counted while
    the publish runs, without an extra pass over the data.
    """
    typed, audit = observe_time_audit(typed_for_rollup(fact, spec, load_time))
    rollup = rollup_daily_count(typed, [d.name for d in spec.group_dimensions])
    write_day_partitions(rollup, path)
    metrics = audit.get
    return PublishResult(path=path, input_rows=int(metrics["input_rows"]), left_out=int(metrics["left_out"]))


def read_rollup(spark: SparkSession, path: str, spec: FactSpec) -> DataFrame:
    return read_published(spark, path, rollup_columns(spec))


def write_load_report(spark: SparkSession, result: PublishResult, path: str) -> None:
    """Record a publish's row accounting as a one-row table beside it."""
    spark.createDataFrame(
        [(result.path, result.input_rows, result.left_out)],
        "published_path string, input_rows bigint, left_out bigint",
    ).write.mode("overwrite").parquet(path)


def run_pipeline(
    spark: SparkSession,
    records: DataFrame,
    spec: FactSpec,
    out_dir: str,
    load_time: dt.datetime | None = None,
    embed: Sequence[str] = (),
) -> tuple[DataFrame, PublishResult]:
    """From nested records and a spec, write the gzip export and the daily table.

    The fact is written once as Parquet under ``out_dir/fact`` so both
    branches read a columnar table instead of re-parsing the input, and a
    lost executor recomputes from it rather than from the raw files. The
    spec is checked before anything is written.
    """
    spec.validate(records.schema)
    fact_path = f"{out_dir}/fact"
    project_fact(records, spec).write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    export_fact(fact, f"{out_dir}/export", embed)
    result = publish_rollup(fact, spec, f"{out_dir}/published/{spec.name}", load_time)
    write_load_report(spark, result, f"{out_dir}/load_report")
    return fact, result


def load_documents(
    spark: SparkSession, folder: str, spec: FactSpec, out_dir: str, load_time: dt.datetime | None = None
) -> tuple[DataFrame, PublishResult]:
    """From a folder of landed JSON documents to the gzip export and the daily table.

    Documents are read and checked once; their records are kept as Parquet
    under ``out_dir/records`` and documents that are not valid JSON under
    ``out_dir/quarantine``. A spec path that no record has raises
    ``SpecError`` before anything is exported or published.
    """
    elements, bad = landing.read_json_documents(spark, folder)
    landing.check_paths_present(elements, spec)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    records = elements.select(*landing.json_record_columns(F.col("text"), spec.source_paths()))
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    return run_pipeline(spark, spark.read.parquet(f"{out_dir}/records"), spec, out_dir, load_time)
