"""Client-level views of call records: history, repeat contacts, sessions, shared phones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factflow.functions.convert import utc_day
from factflow.operators.calls import call_view
from factflow.operators.components import connected_components
from factflow.operators.sql_common import with_calls

REPEAT_WINDOW_SECONDS = 7 * 86_400
SESSION_GAP_SECONDS = 1_800


def client_contact_span(calls: DataFrame) -> DataFrame:
    """Per client: first and last contact, calls, distinct protocols and phones."""
    v = call_view(calls, ["client", "event_time", "protocol", "phone"], valid_time=True, not_null=["client"], distinct=True)
    return v.groupBy("client").agg(
        F.min("event_time").alias("first_contact"),
        F.max("event_time").alias("last_contact"),
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("protocol").alias("protocols"),
        F.countDistinct("phone").alias("phones"),
    )


CLIENT_CONTACT_SPAN_SQL = with_calls("""
SELECT client, min(event_time) AS first_contact, max(event_time) AS last_contact, count(*) AS calls,
       count(DISTINCT protocol) AS protocols, count(DISTINCT phone) AS phones
FROM dcalls WHERE event_time IS NOT NULL AND client IS NOT NULL GROUP BY 1
""")


def repeat_contacts_7d(calls: DataFrame, window_seconds: int = REPEAT_WINDOW_SECONDS) -> DataFrame:
    """Per UTC day: contacts, and repeats of a client's call within the window before.

    A contact repeats when the same client has another contact strictly
    earlier and at most ``window_seconds`` before it, on any day. Each client's
    times are split into spans of that length, so the contact before is in the
    same span or is the last of the one before, and no task orders more of a
    client's times than one span holds.
    """
    v = call_view(calls, ["client", "event_time"], valid_time=True, not_null=["client"], distinct=True)
    span = F.floor(F.unix_seconds("event_time") / window_seconds).alias("span")
    times = v.groupBy("client", span, "event_time").agg(F.count(F.lit(1)).alias("n"))
    last = times.groupBy("client", (F.col("span") + 1).alias("span")).agg(F.max("event_time").alias("before"))
    within = F.lag("event_time").over(Window.partitionBy("client", "span").orderBy("event_time"))
    flagged = times.withColumn("within", within).join(last, ["client", "span"], "left").select(
        utc_day(F.col("event_time")).alias("day"),
        "n",
        (F.unix_seconds("event_time") - F.unix_seconds(F.coalesce("within", "before")) <= window_seconds).alias("repeat"),
    )
    repeats = F.coalesce(F.sum(F.when(F.col("repeat"), F.col("n"))), F.lit(0)).alias("repeats")
    return flagged.groupBy("day").agg(F.sum("n").alias("contacts"), repeats)


REPEAT_CONTACTS_7D_SQL = with_calls("""
SELECT CAST(event_time AS DATE) AS day, count(*) AS contacts, count(*) FILTER (WHERE prior > 0) AS repeats
FROM (SELECT event_time,
             count(*) OVER (PARTITION BY client ORDER BY epoch(event_time)
                            RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS prior
      FROM dcalls WHERE event_time IS NOT NULL AND client IS NOT NULL)
GROUP BY 1
""")


def client_sessions(contacts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of (client, event_time) rows split where the gap exceeds ``gap_seconds``.

    One row per session: its first event, its last event plus the gap, and
    its number of contacts.
    """
    secs = F.unix_seconds(F.col("event_time"))
    w = Window.partitionBy("client").orderBy(secs)
    starts = contacts.select(
        "client",
        "event_time",
        F.coalesce(secs - F.lag(secs).over(w) > gap_seconds, F.lit(True)).cast("int").alias("starts"),
    )
    numbered = starts.withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("client", "session").agg(
        F.min("event_time").alias("session_start"),
        (F.max("event_time") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("contacts"),
    ).drop("session")


def client_sessions_from_calls(calls: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Client sessions over all distinct records with a client and a valid time."""
    v = call_view(calls, ["client", "event_time"], valid_time=True, not_null=["client"], distinct=True)
    return client_sessions(v, gap_seconds)


CLIENT_SESSIONS_SQL = with_calls("""
SELECT client, min(event_time) AS session_start, max(event_time) + INTERVAL 1800 SECOND AS session_end,
       count(*) AS contacts
FROM (SELECT client, event_time,
             sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY client ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT client, event_time, lag(event_time) OVER (PARTITION BY client ORDER BY event_time) AS prev
            FROM dcalls WHERE event_time IS NOT NULL AND client IS NOT NULL))
GROUP BY client, session
""")


def client_phone_components(calls: DataFrame) -> DataFrame:
    """Clients linked through shared phone numbers, as connected components.

    Each phone links its clients to the smallest of them, so a number that
    many clients share gives one link for each client and no pairs.
    ``component`` is the smallest client of the component and ``size`` its
    number of clients.
    """
    used = call_view(calls, ["client", "phone"], not_null=["client"]).distinct()
    first = used.where(F.col("phone").isNotNull()).groupBy("phone").agg(F.min("client").alias("first"))
    links = used.join(first, "phone", "left").select("client", F.coalesce("first", "client").alias("first"))
    labels = connected_components(links).select(F.col("node").alias("client"), "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("client", "component", "size")
