"""Follow call protocols across reopenings.

A protocol's contacts are its distinct records with a valid event time,
ordered by event time, then arrival time, then record number. Per-protocol
latest state uses a mergeable ``max`` over that ordering, so it aggregates
partially before shuffling; sequence reports (history, transitions, reopen
flags) sort each protocol's contacts, which stay few per protocol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factflow.functions.convert import normalized_text, utc_day
from factflow.operators.calls import call_view
from factflow.operators.sql_common import with_calls

_ORDER = ["event_time", "received_at", "record_id"]


def _contacts(calls: DataFrame, extra: list[str]) -> DataFrame:
    return call_view(
        calls, ["protocol", *_ORDER, *extra], valid_time=True, not_null=["protocol"], distinct=True
    )


def _contact_order() -> Window:
    return Window.partitionBy("protocol").orderBy(*_ORDER)


def protocol_status_history(calls: DataFrame) -> DataFrame:
    """Per protocol: its statuses in contact order, first and last time, and contacts."""
    c = _contacts(calls, ["status"])
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(n) for n in _ORDER], F.col("status"))))
    return c.groupBy("protocol").agg(
        F.transform(ordered, lambda s: s["status"]).alias("statuses"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("contacts"),
    )


PROTOCOL_STATUS_HISTORY_SQL = with_calls("""
SELECT protocol, list(status ORDER BY event_time, received_at, record_id) AS statuses,
       min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS contacts
FROM dcalls WHERE event_time IS NOT NULL AND protocol IS NOT NULL GROUP BY 1
""")


def status_transition_counts(calls: DataFrame) -> DataFrame:
    """How often a protocol's contact with one status is followed by one with another."""
    c = _contacts(calls, ["status"])
    w = _contact_order()
    pairs = c.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("n"),
    ).where(F.col("n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


STATUS_TRANSITION_COUNTS_SQL = with_calls("""
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
  FROM dcalls WHERE event_time IS NOT NULL AND protocol IS NOT NULL
  WINDOW w AS (PARTITION BY protocol ORDER BY event_time, received_at, record_id))
WHERE n > 1 GROUP BY 1, 2
""")


def protocol_reopen_rate_daily(calls: DataFrame) -> DataFrame:
    """Per UTC day: contacts, and those reopening a protocol already seen earlier.

    All contacts of a protocol reopen it but one on its first day, so counts by
    protocol and day are enough, and a protocol never has more rows than days.
    """
    days = _contacts(calls, []).groupBy("protocol", utc_day(F.col("event_time")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    opens = F.col("day") == F.min("day").over(Window.partitionBy("protocol"))
    counted = days.select("day", "n", (F.col("n") - opens.cast("int")).alias("reopening"))
    agg = counted.groupBy("day").agg(F.sum("n").alias("contacts"), F.sum("reopening").alias("reopened"))
    return agg.withColumn("rate", F.col("reopened") / F.col("contacts"))


PROTOCOL_REOPEN_RATE_DAILY_SQL = with_calls("""
SELECT day, count(*) AS contacts, count(*) FILTER (WHERE n > 1) AS reopened,
       (count(*) FILTER (WHERE n > 1)) / count(*) AS rate
FROM (SELECT CAST(event_time AS DATE) AS day,
             row_number() OVER (PARTITION BY protocol ORDER BY event_time, received_at, record_id) AS n
      FROM dcalls WHERE event_time IS NOT NULL AND protocol IS NOT NULL)
GROUP BY 1
""")


def latest_struct() -> Column:
    """The contact fields in an order whose maximum is the protocol's latest contact."""
    return F.struct(*[F.col(n) for n in _ORDER], F.col("status"), F.col("operator"))


def latest_status_by_protocol(calls: DataFrame) -> DataFrame:
    """Per protocol: its latest contact and the number of distinct records seen."""
    c = _contacts(calls, ["status", "operator"])
    return merge_protocol_state(None, c)


def merge_protocol_state(state: DataFrame | None, contacts: DataFrame) -> DataFrame:
    """Upsert contacts into a protocol-keyed state table.

    ``state`` rows are (protocol, event_time, status, operator, record_id,
    versions, received_at); ``contacts`` rows are distinct records not yet
    in the state. New protocols are inserted and a protocol changes only
    when a later contact arrives, whatever the arrival order.
    """
    new = contacts.groupBy("protocol").agg(
        F.max(latest_struct()).alias("latest"), F.count(F.lit(1)).alias("versions")
    )
    if state is not None:
        old = state.select(
            "protocol",
            F.struct("event_time", "received_at", "record_id", "status", "operator").alias("latest"),
            "versions",
        )
        new = new.unionByName(old).groupBy("protocol").agg(
            F.max("latest").alias("latest"), F.sum("versions").cast("long").alias("versions")
        )
    return new.select(
        "protocol",
        F.col("latest.event_time").alias("event_time"),
        F.col("latest.status").alias("status"),
        F.col("latest.operator").alias("operator"),
        F.col("latest.record_id").alias("record_id"),
        "versions",
        F.col("latest.received_at").alias("received_at"),
    )


LATEST_STATUS_BY_PROTOCOL_SQL = with_calls("""
SELECT protocol, event_time, status, operator, record_id, versions FROM (
  SELECT protocol, event_time, status, operator, record_id,
         count(*) OVER (PARTITION BY protocol) AS versions,
         row_number() OVER (PARTITION BY protocol ORDER BY event_time DESC, received_at DESC, record_id DESC) AS n
  FROM dcalls WHERE event_time IS NOT NULL AND protocol IS NOT NULL)
WHERE n = 1
""")

OPEN_STATES = ("open", "pending")


def open_backlog_daily(
    calls: DataFrame,
    first_day: dt.date = dt.date(2024, 1, 1),
    last_day: dt.date = dt.date(2024, 3, 31),
) -> DataFrame:
    """Per day in [first_day, last_day]: protocols whose state at the day's end is open or pending.

    A protocol's state on a day is the status of its latest contact up to
    that day's end. Each protocol's last contact per day governs the days up
    to its next contact day; open spans become +1/-1 steps on their first and
    past-last days, and a running sum over the day axis gives the backlog.
    The running sum runs over one row per day, not per record.
    """
    c = _contacts(calls, ["status"]).withColumn("day", utc_day(F.col("event_time")))
    per_day = c.groupBy("protocol", "day").agg(F.max(F.struct(*[F.col(n) for n in _ORDER], F.col("status"))).alias("last"))
    spans = per_day.select(
        "day",
        F.lead("day").over(Window.partitionBy("protocol").orderBy("day")).alias("next_day"),
        normalized_text(F.col("last.status")).isin(*OPEN_STATES).alias("open"),
    ).where(F.col("open"))
    steps = spans.select(F.col("day"), F.lit(1).alias("step")).unionByName(
        spans.where(F.col("next_day").isNotNull()).select(F.col("next_day").alias("day"), F.lit(-1).alias("step"))
    )
    spark: SparkSession = calls.sparkSession
    axis = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"), F.lit(0).alias("step")
    )
    per = steps.unionByName(axis).groupBy("day").agg(F.sum("step").alias("step"))
    running = per.withColumn(
        "backlog",
        F.sum("step").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)),
    )
    return running.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).select(
        "day", F.col("backlog").cast("long").alias("backlog")
    )


OPEN_BACKLOG_DAILY_SQL = with_calls(""",
c AS (SELECT * FROM dcalls WHERE event_time IS NOT NULL AND protocol IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
state AS (
  SELECT days.day, c.protocol,
         arg_max_null(c.status_norm, (c.event_time, c.received_at, c.record_id)) AS st
  FROM days JOIN c ON c.event_time < days.day + INTERVAL 1 DAY
  GROUP BY days.day, c.protocol)
SELECT days.day, CAST(count(state.protocol) FILTER (WHERE state.st IN ('open', 'pending')) AS BIGINT) AS backlog
FROM days LEFT JOIN state ON state.day = days.day GROUP BY days.day
""")
