"""Daily count rollup of a fact and coarser views of a published rollup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from factflow.functions.convert import utc_day, utc_midnight

ROLLUP_KEY = "segment_day"


def rollup_daily_count(typed: DataFrame, dims: Sequence[str], time_col: str = "event_time") -> DataFrame:
    """One row per UTC day and combination of dimension values, with a row count.

    Rows without an event time are left out. Null dimension values form their
    own groups and numeric dimensions are grouping keys, never summed. Spark
    aggregates partially before the shuffle, so a hot key costs no more than
    a cold one.
    """
    dim_cols = [F.col(f"`{d}`") for d in dims]
    grouped = (
        typed.where(F.col(time_col).isNotNull())
        .groupBy(utc_day(F.col(time_col)).alias(ROLLUP_KEY), *dim_cols)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grouped.select(ROLLUP_KEY, utc_midnight(F.col(ROLLUP_KEY)).alias("__time"), *dim_cols, "count")


def observe_time_audit(typed: DataFrame, time_col: str = "event_time", name: str = "time_audit") -> tuple[DataFrame, Observation]:
    """Attach counters of all rows and of rows left out for a missing time.

    The counters fill in when an action runs over the returned DataFrame, so
    the audit costs no extra pass.
    """
    obs = Observation(name)
    observed = typed.observe(
        obs,
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col(time_col).isNull()).alias("left_out"),
    )
    return observed, obs


def weekly_totals(rollup: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Coarsen a daily rollup to weeks starting on Monday, summing counts."""
    week_start = F.date_sub(F.col(ROLLUP_KEY), (F.dayofweek(F.col(ROLLUP_KEY)) + 5) % 7)
    return (
        rollup.groupBy(week_start.alias("week_start"), *[F.col(f"`{d}`") for d in dims])
        .agg(F.sum("count").cast("long").alias("count"))
    )


def daily_totals(rollup: DataFrame, operator_col: str = "operator") -> DataFrame:
    """Per published day: total records, distinct agents and rollup rows."""
    return rollup.groupBy(ROLLUP_KEY).agg(
        F.sum("count").cast("long").alias("total"),
        F.countDistinct(operator_col).alias("operators"),
        F.count(F.lit(1)).alias("rows"),
    )
