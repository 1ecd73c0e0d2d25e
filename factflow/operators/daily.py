"""Day-, hour- and agent-level reports over delivered call records.

Each report takes the raw ``service_calls`` DataFrame and returns a small
aggregate. Aggregations run partially before their shuffle, so a hot agent
or day costs no more than any other; windows only ever run over those
already-aggregated rows. ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factflow.functions.convert import truncate_to_hour
from factflow.operators.calls import call_view, is_abandoned
from factflow.operators.sql_common import with_calls


def operator_daily_summary(calls: DataFrame) -> DataFrame:
    """Per UTC day and agent: calls, rated calls, mean rating and talk time."""
    v = call_view(calls, ["day", "operator", "rating", "duration_s"], valid_time=True, distinct=True)
    return v.groupBy("day", "operator").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_evaluation"),
        F.count("duration_s").alias("timed"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("long").alias("total_duration_seconds"),
    )


OPERATOR_DAILY_SUMMARY_SQL = with_calls("""
SELECT CAST(event_time AS DATE) AS day, operator,
       count(*) AS calls, count(rating) AS rated, avg(rating) AS avg_evaluation,
       count(duration_s) AS timed, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS total_duration_seconds
FROM dcalls WHERE event_time IS NOT NULL GROUP BY 1, 2
""")


def hourly_call_volume(calls: DataFrame) -> DataFrame:
    """Calls per UTC hour of event time, with how many were abandoned."""
    v = call_view(calls, ["event_time", "status"], valid_time=True, distinct=True)
    return v.groupBy(truncate_to_hour(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_abandoned()).alias("abandoned"),
    )


HOURLY_CALL_VOLUME_SQL = with_calls("""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS calls,
       count(*) FILTER (WHERE status_norm = 'abandoned') AS abandoned
FROM dcalls WHERE event_time IS NOT NULL GROUP BY 1
""")


def abandonment_rate_daily(calls: DataFrame) -> DataFrame:
    """Share of calls with a status that were abandoned, per UTC day."""
    v = call_view(calls, ["day", "status"], valid_time=True, distinct=True)
    agg = v.groupBy("day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("status").alias("with_status"),
        F.count_if(is_abandoned()).alias("abandoned"),
    )
    return agg.withColumn(
        "rate", F.when(F.col("with_status") > 0, F.col("abandoned") / F.col("with_status"))
    )


ABANDONMENT_RATE_DAILY_SQL = with_calls("""
SELECT CAST(event_time AS DATE) AS day, count(*) AS calls, count(status) AS with_status,
       count(*) FILTER (WHERE status_norm = 'abandoned') AS abandoned,
       CASE WHEN count(status) > 0
            THEN (count(*) FILTER (WHERE status_norm = 'abandoned')) / count(status) END AS rate
FROM dcalls WHERE event_time IS NOT NULL GROUP BY 1
""")


def channel_daily_mix(calls: DataFrame) -> DataFrame:
    """Calls per UTC day and contact channel, with the channel's share of the day."""
    v = call_view(calls, ["day", "channel"], valid_time=True, distinct=True)
    per = v.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("calls"))
    return per.withColumn("share", F.col("calls") / F.sum("calls").over(Window.partitionBy("day")))


CHANNEL_DAILY_MIX_SQL = with_calls("""
SELECT day, channel, calls, calls / sum(calls) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(event_time AS DATE) AS day, channel, count(*) AS calls
      FROM dcalls WHERE event_time IS NOT NULL GROUP BY 1, 2)
""")


def evaluation_by_channel(calls: DataFrame) -> DataFrame:
    """Per contact channel: calls, rated calls and mean rating, over all records."""
    v = call_view(calls, ["channel", "rating"], distinct=True)
    return v.groupBy("channel").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_evaluation"),
    )


EVALUATION_BY_CHANNEL_SQL = with_calls("""
SELECT channel, count(*) AS calls, count(rating) AS rated, avg(rating) AS avg_evaluation
FROM dcalls GROUP BY 1
""")


def operator_call_share(calls: DataFrame) -> DataFrame:
    """Each agent's calls and share of all distinct records over the whole period."""
    v = call_view(calls, ["operator"], distinct=True)
    per = v.groupBy("operator").agg(F.count(F.lit(1)).alias("calls"))
    total = F.sum("calls").over(Window.partitionBy(F.lit(0)))
    return per.withColumn("share", F.col("calls") / total)


OPERATOR_CALL_SHARE_SQL = with_calls("""
SELECT operator, count(*) AS calls, count(*) / (SELECT count(*) FROM dcalls) AS share
FROM dcalls GROUP BY 1
""")


def top_operators_daily(calls: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` agents with most calls per UTC day; ties broken by name in binary order."""
    v = call_view(calls, ["day", "operator"], valid_time=True, not_null=["operator"], distinct=True)
    per = v.groupBy("day", "operator").agg(F.count(F.lit(1)).alias("calls"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("calls").desc(), F.col("operator")))
    return per.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "operator", "calls")


TOP_OPERATORS_DAILY_SQL = with_calls("""
SELECT day, CAST(rank AS INTEGER) AS rank, operator, calls FROM (
  SELECT day, operator, calls,
         row_number() OVER (PARTITION BY day ORDER BY calls DESC, operator) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS day, operator, count(*) AS calls
        FROM dcalls WHERE event_time IS NOT NULL AND operator IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
""")


def daily_grouping_sets(calls: DataFrame) -> DataFrame:
    """Daily counts by agent and status with per-agent, per-status and per-day subtotals.

    Every row is counted, re-deliveries included. The ``*_all`` flags mark
    subtotal rows, telling them apart from real null agents or statuses.
    """
    v = call_view(calls, ["day", "operator", "status"], valid_time=True)
    counts = v.groupBy("day", "operator", "status").agg(F.count(F.lit(1)).alias("count"))
    grouped = counts.groupingSets(
        [["day", "operator", "status"], ["day", "operator"], ["day", "status"], ["day"]],
        "day",
        "operator",
        "status",
    ).agg(
        F.sum("count").alias("count"),
        (F.grouping("operator") == 1).alias("operator_all"),
        (F.grouping("status") == 1).alias("status_all"),
    )
    return grouped.select("day", "operator", "status", "operator_all", "status_all", "count")


DAILY_GROUPING_SETS_SQL = with_calls("""
SELECT CAST(event_time AS DATE) AS day, operator, status,
       grouping(operator) = 1 AS operator_all, grouping(status) = 1 AS status_all, count(*) AS count
FROM calls WHERE event_time IS NOT NULL
GROUP BY GROUPING SETS ((1, operator, status), (1, operator), (1, status), (1))
""")


def rolling_7day_operator_counts(calls: DataFrame) -> DataFrame:
    """Per agent and day worked: calls that day and over the trailing seven calendar days."""
    v = call_view(calls, ["day", "operator"], valid_time=True, not_null=["operator"], distinct=True)
    per = v.groupBy("operator", "day").agg(F.count(F.lit(1)).alias("calls"))
    trailing = (
        Window.partitionBy("operator").orderBy(F.unix_date(F.col("day"))).rangeBetween(-6, 0)
    )
    return per.withColumn("calls_7d", F.sum("calls").over(trailing))


ROLLING_7DAY_OPERATOR_COUNTS_SQL = with_calls("""
SELECT a.operator, a.day, a.calls, sum(b.calls) AS calls_7d
FROM (SELECT operator, CAST(event_time AS DATE) AS day, count(*) AS calls FROM dcalls
      WHERE event_time IS NOT NULL AND operator IS NOT NULL GROUP BY 1, 2) a
JOIN (SELECT operator, CAST(event_time AS DATE) AS day, count(*) AS calls FROM dcalls
      WHERE event_time IS NOT NULL AND operator IS NOT NULL GROUP BY 1, 2) b
  ON a.operator = b.operator AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.operator, a.day, a.calls
""")


def late_arrival_report(calls: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows that arrived over a day late, and the longest delay."""
    v = call_view(calls, ["day", "event_time", "received_at"], valid_time=True)
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))
    return v.groupBy(F.col("day").alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > 86_400 * 1_000_000).alias("late_rows"),
        F.floor(F.max(delay_us) / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = with_calls("""
SELECT CAST(event_time AS DATE) AS event_day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM calls WHERE event_time IS NOT NULL GROUP BY 1
""")

DURATION_BUCKETS = (0, 60, 300, 900, 3600)


def duration_histogram(calls: DataFrame, buckets: tuple[int, ...] = DURATION_BUCKETS) -> DataFrame:
    """Calls per status and call-length bucket, from durations that parse."""
    v = call_view(calls, ["status", "duration_s"], not_null=["duration_s"], distinct=True)
    bucket = F.lit(buckets[0])
    for lower in buckets[1:]:
        bucket = F.when(F.col("duration_s") >= lower, F.lit(lower)).otherwise(bucket)
    return v.groupBy("status", bucket.cast("long").alias("bucket_start")).agg(F.count(F.lit(1)).alias("calls"))


DURATION_HISTOGRAM_SQL = with_calls("""
SELECT status, CAST(CASE WHEN duration_s >= 3600 THEN 3600 WHEN duration_s >= 900 THEN 900
                         WHEN duration_s >= 300 THEN 300 WHEN duration_s >= 60 THEN 60 ELSE 0 END AS BIGINT) AS bucket_start,
       count(*) AS calls
FROM dcalls WHERE duration_s IS NOT NULL GROUP BY 1, 2
""")
