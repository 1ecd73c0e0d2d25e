"""Maintaining the published daily datasource: reloads, backfills and views of it.

The datasource is a Parquet table partitioned by ``segment_day``. A load
replaces exactly the days it contains (dynamic partition overwrite), so a
reload or a restart after a stop converges to the same table without any
manual cleanup: every day the load touches is rewritten whole, and files a
stopped attempt left in Spark's hidden staging folders are never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factflow.operators.calls import call_view
from factflow.operators.project import project_fact
from factflow.operators.rollup import ROLLUP_KEY, daily_totals, rollup_daily_count, weekly_totals
from factflow.plans.pipeline import read_rollup, rollup_columns, typed_for_rollup
from factflow.plans.service_jobs import late_days
from factflow.sinks.published import write_day_partitions
from factflow.sources.tables import read_table
from factflow.spec import FactSpec


def daily_rollup(calls: DataFrame, spec: FactSpec, load_time: dt.datetime | None = None) -> DataFrame:
    """The daily rollup of records by a spec, before publishing."""
    typed = typed_for_rollup(project_fact(calls, spec), spec, load_time)
    return rollup_daily_count(typed, [d.name for d in spec.group_dimensions])


def reload_days(spark: SparkSession, calls: DataFrame, spec: FactSpec, published_path: str) -> DataFrame:
    """Merge a new load into the published table, replacing whole days, and return the table.

    Days present in the load hold only its rows afterwards, even where the
    old table had groups the load lacks; all other days keep their rows.
    Running the same reload again, or again after it stopped part way,
    gives the same table.
    """
    write_day_partitions(daily_rollup(calls, spec), published_path)
    return read_rollup(spark, published_path, spec)


def published_day_totals(spark: SparkSession, published_path: str, spec: FactSpec) -> DataFrame:
    """Per published day: total records, distinct agents and rollup rows."""
    return daily_totals(read_rollup(spark, published_path, spec))


def published_weekly(spark: SparkSession, published_path: str, spec: FactSpec) -> DataFrame:
    """The published table coarsened to weeks starting on Monday."""
    return weekly_totals(read_rollup(spark, published_path, spec), [d.name for d in spec.group_dimensions])


def backfill_late(
    spark: SparkSession, calls: DataFrame, spec: FactSpec, published_path: str, cutoff: dt.datetime
) -> DataFrame:
    """Recompute in full every day touched by records received since ``cutoff`` and republish it.

    Touched days are rolled up from all records of those days, early and
    late, and replace their partitions; days without late records are left
    alone. Returns the republished days as read back from the table.
    """
    days = late_days(calls, spec, cutoff)
    touched = daily_rollup(calls, spec).join(days, ROLLUP_KEY, "left_semi")
    write_day_partitions(touched, published_path)
    back = read_rollup(spark, published_path, spec)
    return back.join(days, ROLLUP_KEY, "left_semi").select(*rollup_columns(spec))


def stale_counts(published: DataFrame, calls: DataFrame) -> DataFrame:
    """Days, agents and statuses whose published count is not the number of their records.

    Both sides' counts are added up by group, so a group that one side lacks
    has 0 there and null agents or statuses meet. Re-deliveries count.
    """
    own = call_view(calls, ["day", "operator", "status"], valid_time=True)
    own = own.groupBy(F.col("day").alias(ROLLUP_KEY), "operator", "status").agg(F.count(F.lit(1)).alias("recomputed"))
    before = published.select(ROLLUP_KEY, "operator", "status", F.col("count").alias("published"))
    both = before.unionByName(own, allowMissingColumns=True).groupBy(ROLLUP_KEY, "operator", "status")
    totals = both.agg(*[F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("published", "recomputed")])
    return totals.where("published <> recomputed")


def stale_published_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the published daily counts no longer match the delivered records, to choose days to load again."""
    return stale_counts(read_table(spark, base_dir, "published_rollup"), read_table(spark, base_dir, "service_calls"))
