"""Groups of clients linked by shared phone numbers, kept current while records arrive.

Clients and phones are nodes, and a record links its client to its phone. The
stored state says for each node which component it belongs to. A batch looks up
the components of its own nodes, joins those that its links connect, and
writes new rows only for nodes that are new or change their component. Rows are
written under the batch's id and the newest row of a node counts, so a batch
that runs again after a stop gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factflow.operators.calls import call_view
from factflow.operators.components import connected_components
from factflow.session import new_run_dir
from factflow.streaming import jobs

# Clients come before phones, so the smallest node of a component is a client.
CLIENT, PHONE = "c", "p"
STATE_SCHEMA = f"node string, component string, {jobs.BATCH_KEY} long"


def _newest(state: DataFrame) -> DataFrame:
    return state.groupBy("node").agg(F.max_by("component", jobs.BATCH_KEY).alias("component"))


def start_phone_groups(stream: DataFrame, state_path: str, checkpoint: str, trigger: dict = jobs.AVAILABLE_NOW) -> StreamingQuery:
    """Keep every client's component in ``state_path``; the order of records does not matter."""
    spark = stream.sparkSession
    client, phone = F.concat(F.lit(CLIENT), "client"), F.concat(F.lit(PHONE), "phone")
    # A client without a phone is linked to itself.
    links = call_view(stream, ["client", "phone"], not_null=["client"]).select(client.alias("a"), F.coalesce(phone, client).alias("b"))

    def handle(df: DataFrame, batch_id: int) -> None:
        path = f"{new_run_dir(spark, 'phone-links')}/links"
        df.distinct().write.parquet(path)
        fresh = spark.read.schema("a string, b string").parquet(path)
        nodes = fresh.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        earlier = jobs.stored_before(spark, state_path, batch_id)
        known = _newest(earlier) if earlier is not None else nodes.withColumn("component", F.lit(None).cast("string")).limit(0)
        # The batch's links, and one from each of its known nodes to its component.
        touched = nodes.join(known, "node").select(F.col("node").alias("a"), F.col("component").alias("b"))
        joined = connected_components(fresh.union(touched)).select("node", F.col("component").alias("joined"))
        moved = known.join(joined.withColumnRenamed("node", "component"), "component").where("component <> joined").select("node", "joined")
        new = joined.join(known, "node", "left_anti")
        jobs.write_batch(new.union(moved).select("node", F.col("joined").alias("component")), state_path, batch_id)

    return jobs._start(links, handle, checkpoint, "phone_groups", trigger)


def read_phone_groups(spark: SparkSession, state_path: str) -> DataFrame:
    """Per client: its component, named by the smallest client in it, and how many clients that has."""
    state = _newest(spark.read.schema(STATE_SCHEMA).parquet(state_path)).where(F.startswith("node", F.lit(CLIENT)))
    clients = state.select(F.substr("node", F.lit(2)).alias("client"), F.substr("component", F.lit(2)).alias("component"))
    sizes = clients.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return clients.join(sizes, "component").select("client", "component", "size")
