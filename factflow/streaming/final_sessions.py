"""Client sessions from a stream, each emitted once, when nothing can change it any more.

Contacts count for a session if they arrive within a fixed wait after their
event time. So once records arrive that are later than a session's end plus
that wait, the session is final. Only contacts of sessions that are not final
yet are kept between batches. Each batch writes them as a new version under
its own id and reads the version before, so a batch that runs again after a
stop gives the same result and emits nothing twice.

Records must arrive in the order of ``received_at``, up to the size of a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factflow.operators.calls import call_view
from factflow.operators.clients import SESSION_GAP_SECONDS, client_sessions
from factflow.streaming import jobs

EVERY_BATCH = 2**62
SESSION_SCHEMA = "client string, session_start timestamp, session_end timestamp, contacts long, final_at timestamp"


def _later(time: str, seconds: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(F.col(time)) + seconds)


def _sessions(contacts: DataFrame, wait_seconds: int) -> DataFrame:
    sessions = client_sessions(contacts.select("client", "event_time"), SESSION_GAP_SECONDS)
    return sessions.withColumn("final_at", _later("session_end", wait_seconds))


def _latest_state(spark: SparkSession, out_path: str, before: int) -> DataFrame | None:
    """What the last batch before ``before`` kept: open contacts, and one row without a client that holds the clock."""
    state = jobs.stored_before(spark, f"{out_path}/open", before)
    if state is None:
        return None
    latest = state.agg(F.max(jobs.BATCH_KEY)).first()[0]
    return None if latest is None else state.where(F.col(jobs.BATCH_KEY) == latest).select("client", "event_time", "clock")


def start_final_sessions(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict = jobs.AVAILABLE_NOW,
    wait_seconds: int = jobs.LATE_LIMIT_SECONDS,
) -> StreamingQuery:
    """Emit each client session once it is final; contacts that come too late go to their own table.

    Under ``out_path``: ``sessions`` and ``late``, and the contacts of open
    sessions in ``open``. Re-delivered records count once.
    """
    spark = stream.sparkSession
    contacts = call_view(stream, ["record_id", "received_at", "client", "event_time"], valid_time=True, not_null=["client"])

    def handle(df: DataFrame, batch_id: int) -> None:
        fresh = jobs.first_deliveries(df, f"{out_path}/records", batch_id, ["client", "event_time"])
        late = F.unix_micros("received_at") - F.unix_micros("event_time") > wait_seconds * 1_000_000
        jobs.write_batch(fresh.where(late), f"{out_path}/late", batch_id)
        waiting = fresh.where(~late).select("client", "event_time")
        clocks = fresh.agg(F.max("received_at").alias("clock"))
        state = _latest_state(spark, out_path, batch_id)
        if state is not None:
            waiting = waiting.union(state.where("client is not null").select("client", "event_time"))
            clocks = clocks.union(state.where("client is null").select("clock"))
        clock = clocks.agg(F.max("clock").alias("clock"))
        final = _sessions(waiting, wait_seconds).join(F.broadcast(clock)).where(F.col("final_at") < F.col("clock"))  # one row
        jobs.write_batch(final.drop("clock"), f"{out_path}/sessions", batch_id)
        emitted = _stored_sessions(spark, out_path).where(F.col(jobs.BATCH_KEY) == batch_id)
        # A client's sessions become final in order, so what comes after the last final one is open.
        closed = emitted.groupBy("client").agg(F.max("session_end").alias("closed"))
        left = waiting.join(closed, "client", "left").where("closed is null or event_time > closed")
        kept = left.select("client", "event_time", F.lit(None).cast("timestamp").alias("clock"))
        marker = clock.select(F.lit(None).cast("string").alias("client"), F.lit(None).cast("timestamp").alias("event_time"), "clock")
        jobs.write_batch(kept.union(marker), f"{out_path}/open", batch_id)

    return jobs._start(contacts, handle, checkpoint, "final_sessions", trigger)


def _stored_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(f"{SESSION_SCHEMA}, {jobs.BATCH_KEY} long").parquet(f"{out_path}/sessions")


def emitted_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """All sessions emitted so far; none of them is ever revised."""
    return _stored_sessions(spark, out_path).drop(jobs.BATCH_KEY)


def open_sessions(spark: SparkSession, out_path: str, wait_seconds: int = jobs.LATE_LIMIT_SECONDS) -> DataFrame:
    """The sessions that later contacts could still change, as they stand. They are final if no more records come."""
    state = _latest_state(spark, out_path, EVERY_BATCH)
    if state is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return _sessions(state.where("client is not null"), wait_seconds)
