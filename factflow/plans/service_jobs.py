"""Jobs over a delivery folder: each takes a session and the folder's path.

A delivery folder holds one Parquet file per table (``service_calls``,
``fact_specs``, ``published_rollup`` ...). Jobs that write tables put them in
a fresh run folder under the session's shared work folder and return what
they read back from there.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factflow.functions.convert import parse_event_time, utc_day
from factflow.operators import clients, daily, models, protocols, quality, sketches, topics
from factflow.operators.sql_common import with_calls
from factflow.operators.project import dimension_columns, project_fact
from factflow.operators.rollup import ROLLUP_KEY
from factflow.plans.pipeline import export_fact, publish_rollup, read_rollup, write_load_report
from factflow import spec as spec_module
from factflow.session import new_run_dir, ship_by_value
from factflow.sinks.ndjson import read_ndjson
from factflow.sources import inference
from factflow.sources.recovery import recover_records
from factflow.sources.tables import load_spec, read_table
from factflow.spec import FactSpec, spec_error_code


def calls_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "service_calls")


# Reports over delivered records.


def operator_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.operator_daily_summary(calls_table(spark, base_dir))


def hourly_call_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.hourly_call_volume(calls_table(spark, base_dir))


def abandonment_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.abandonment_rate_daily(calls_table(spark, base_dir))


def channel_daily_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.channel_daily_mix(calls_table(spark, base_dir))


def evaluation_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.evaluation_by_channel(calls_table(spark, base_dir))


def operator_call_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.operator_call_share(calls_table(spark, base_dir))


def top_operators_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.top_operators_daily(calls_table(spark, base_dir))


def daily_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_grouping_sets(calls_table(spark, base_dir))


def rolling_7day_operator_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.rolling_7day_operator_counts(calls_table(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.late_arrival_report(calls_table(spark, base_dir))


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.duration_histogram(calls_table(spark, base_dir))


def protocol_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return protocols.protocol_status_history(calls_table(spark, base_dir))


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return protocols.status_transition_counts(calls_table(spark, base_dir))


def protocol_reopen_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return protocols.protocol_reopen_rate_daily(calls_table(spark, base_dir))


def open_backlog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return protocols.open_backlog_daily(calls_table(spark, base_dir))


def latest_status_by_protocol(spark: SparkSession, base_dir: str) -> DataFrame:
    """The protocol-keyed state table after merging every delivered contact."""
    state = protocols.latest_status_by_protocol(calls_table(spark, base_dir))
    path = f"{new_run_dir(spark, 'protocol_state')}/state"
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("received_at")


def client_contact_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return clients.client_contact_span(calls_table(spark, base_dir))


def repeat_contacts_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return clients.repeat_contacts_7d(calls_table(spark, base_dir))


def client_phone_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return clients.client_phone_components(calls_table(spark, base_dir))


def dimension_text_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dimension_text_variants(calls_table(spark, base_dir))


def drop_redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the record table without re-deliveries and report each record's copies."""
    path = f"{new_run_dir(spark, 'records')}/records"
    quality.redelivery_counts(calls_table(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("record_id", "received_at", "source_file", "copies")


# Spec-driven jobs.


def rollup_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rollup_reconciliation(calls_table(spark, base_dir), load_spec(spark, base_dir, "service_daily"))


def column_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_quality_profile(calls_table(spark, base_dir), load_spec(spark, base_dir, "service"))


def quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quarantine_bad_records(calls_table(spark, base_dir), load_spec(spark, base_dir, "service"))


def validate_fact_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spec of the spec table with the first rule it breaks, checked before any data job."""
    schema = calls_table(spark, base_dir).schema
    ship_by_value(spec_module)

    def check(batches):
        for pdf in batches:
            errors = [spec_error_code(text, schema) for text in pdf["spec_json"]]
            out = pdf[["spec_id", "fact_name"]].copy()
            out["error"] = errors
            out["valid"] = [e is None for e in errors]
            yield out[["spec_id", "fact_name", "valid", "error"]]

    specs = read_table(spark, base_dir, "fact_specs").select("spec_id", "fact_name", "spec_json")
    return specs.mapInPandas(check, "spec_id bigint, fact_name string, valid boolean, error string")


def publish_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the service_daily rollup partitioned by day and return the published table."""
    spec = load_spec(spark, base_dir, "service_daily")
    run = new_run_dir(spark, "publish_daily_rollup")
    result = publish_rollup(project_fact(calls_table(spark, base_dir), spec), spec, f"{run}/published/{spec.name}")
    write_load_report(spark, result, f"{run}/load_report")
    return read_rollup(spark, result.path, spec)


def service_rollup_full_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rollup at the grain of every column of the full service spec."""
    spec = load_spec(spark, base_dir, "service")
    run = new_run_dir(spark, "service_rollup")
    result = publish_rollup(project_fact(calls_table(spark, base_dir), spec), spec, f"{run}/published/{spec.name}")
    return read_rollup(spark, result.path, spec)


NO_TIME_LOAD_TIME = dt.datetime(2024, 4, 1, 6, 30, tzinfo=dt.timezone.utc)


def rollup_without_time_column(spark: SparkSession, base_dir: str, load_time: dt.datetime = NO_TIME_LOAD_TIME) -> DataFrame:
    """Roll up the no_time spec with every record stamped with the caller's load time."""
    spec = load_spec(spark, base_dir, "no_time")
    run = new_run_dir(spark, "rollup_no_time")
    result = publish_rollup(project_fact(calls_table(spark, base_dir), spec), spec, f"{run}/published/{spec.name}", load_time)
    return read_rollup(spark, result.path, spec)


def typed_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The service_typed fact as parsed event time plus dimensions in declared types."""
    spec = load_spec(spark, base_dir, "service_typed")
    typed = dimension_columns(project_fact(calls_table(spark, base_dir), spec), spec)
    return typed.where(F.col("event_time").isNotNull())


def project_fact_scoped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The service_scoped fact, whose later column reads an earlier output."""
    return project_fact(calls_table(spark, base_dir), load_spec(spark, base_dir, "service_scoped"))


def export_fact_ndjson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the service_typed fact as gzip NDJSON and read the export back.

    ``detail_nested`` tells whether a detail was exported as nested JSON.
    """
    spec = load_spec(spark, base_dir, "service_typed")
    path = f"{new_run_dir(spark, 'export')}/{spec.name}"
    export_fact(project_fact(calls_table(spark, base_dir), spec), path, embed=["detail"])
    back = spark.read.schema(
        "date string, evaluation string, duration string, channel string, detail variant"
    ).json(path)
    kind = F.schema_of_variant(F.col("detail"))
    nested = F.startswith(kind, F.lit("OBJECT")) | F.startswith(kind, F.lit("ARRAY"))
    return back.select(
        "date",
        "evaluation",
        "duration",
        "channel",
        F.when(nested, F.to_json(F.col("detail"))).otherwise(F.try_variant_get(F.col("detail"), "$", "string")).alias("detail"),
        F.when(F.col("detail").isNotNull(), nested).alias("detail_nested"),
    )


def _fact_schema_ddl(fact: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fact.schema.fields)


def export_roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the service fact, read it back with the fact's types and compare whole rows.

    Rows are matched as multisets (null equals null, NaN equals NaN). A fact
    row without a match counts for one column if a row read back is equal in
    all others, and for every column if there is none.
    """
    spec = load_spec(spark, base_dir, "service")
    fact = project_fact(calls_table(spark, base_dir), spec)
    run = new_run_dir(spark, "roundtrip")
    fact_path = f"{run}/fact"
    fact.write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    export_fact(fact, f"{run}/export")
    back = read_ndjson(spark, f"{run}/export", _fact_schema_ddl(fact))
    names = fact.columns

    unmatched = fact.exceptAll(back)

    def without_one(df: DataFrame) -> DataFrame:
        """Each row once for each column, as a digest of the others."""
        others = [
            F.struct(F.lit(n).alias("dimension"), F.sha2(F.to_json(F.struct(*[F.col(f"`{m}`") for m in names if m != n])), 256).alias("rest"))
            for n in names
        ]
        return df.select(F.explode(F.array(*others)).alias("c")).select("c.*")

    explained = without_one(unmatched).join(without_one(back.exceptAll(fact)), ["dimension", "rest"], "left_semi")
    by_column = {r["dimension"]: r["count"] for r in explained.groupBy("dimension").count().collect()}
    counts = [df.count() for df in (fact, back, unmatched)]
    rows = [(n, *counts[:2], max(0, counts[2] - sum(by_column.values()) + by_column.get(n, 0))) for n in names]
    return spark.createDataFrame(rows, "dimension string, rows_written bigint, rows_read bigint, mismatches bigint")


NUMERIC_KEYS = {
    "type": "json",
    "fact": {
        "name": "numeric_keys",
        "dimensions": [
            {"name": "identifier", "value": "atendimento.protocolo", "type": "long"},
            {"name": "client", "value": "cliente.cpf", "type": "long"},
            {"name": "evaluation", "value": "atendimento.avaliacao", "type": "long"},
            {"name": "date", "value": "atendimento.data", "isTimeDimension": True, "format": "dd/MM/yyyy HH:mm:ss"},
            {"name": "status", "value": "atendimento.status"},
        ],
    },
}


def numeric_key_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls keyed by 64-bit integers, for joins with systems that number calls and clients."""
    return project_fact(calls_table(spark, base_dir), FactSpec.from_dict(NUMERIC_KEYS))


def publish_from_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the service_daily rollup from its gzip export, as a downstream store would."""
    spec = load_spec(spark, base_dir, "service_daily")
    run = new_run_dir(spark, "publish_from_export")
    export_fact(project_fact(calls_table(spark, base_dir), spec), f"{run}/export")
    schema = ", ".join(f"`{n}` string" for n in spec.names)
    exported = read_ndjson(spark, f"{run}/export", schema, name_glob="*.json.gz")
    result = publish_rollup(exported, spec, f"{run}/published/{spec.name}")
    return read_rollup(spark, result.path, spec)


def apply_all_valid_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact table of every valid spec, each in a folder of its own with the spec's columns.

    What comes back is read from those tables: one row per fact row, with the
    fact's name and the row as JSON text, since the tables' columns differ.
    """
    calls = calls_table(spark, base_dir)
    texts = [r["spec_json"] for r in read_table(spark, base_dir, "fact_specs").select("spec_json").collect()]
    valid = [s for s in map(FactSpec.from_json, texts) if s.first_error(calls.schema) is None]
    if not valid:
        raise ValueError("no valid spec in the spec table")
    run, written = new_run_dir(spark, "all_specs"), []
    for spec in valid:
        path = f"{run}/{spec.name}"
        project_fact(calls, spec).write.parquet(path)
        written.append(spark.read.parquet(path).select(F.lit(spec.name).alias("fact_name"), F.to_json(F.struct("*")).alias("fact")))
    return reduce(DataFrame.union, written)


BACKFILL_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def late_days(calls: DataFrame, spec: FactSpec, cutoff: dt.datetime) -> DataFrame:
    """UTC days with a valid event time among records received at or after ``cutoff``."""
    t = spec.time_dimension
    ts = parse_event_time(F.col(t.value), t.format)
    late = calls.where(F.col("received_at") >= F.lit(cutoff)).select(utc_day(ts).alias(ROLLUP_KEY))
    return late.where(F.col(ROLLUP_KEY).isNotNull()).distinct()


# Reference SQL for the spec-driven jobs, over the flat call views.

PUBLISH_DAILY_ROLLUP_SQL = with_calls("""
SELECT CAST(event_time AS DATE) AS segment_day, CAST(CAST(event_time AS DATE) AS TIMESTAMP) AS __time,
       operator, status, count(*) AS count
FROM calls WHERE event_time IS NOT NULL GROUP BY 1, 2, 3, 4
""")

SERVICE_ROLLUP_FULL_SPEC_SQL = with_calls(r"""
SELECT CAST(event_time AS DATE) AS segment_day, CAST(CAST(event_time AS DATE) AS TIMESTAMP) AS __time,
       protocol AS identifier,
       CASE WHEN rating IS NOT NULL THEN CAST(regexp_replace(rating_text, '^\s+|\s+$', '', 'g') AS FLOAT)
            WHEN regexp_full_match(rating_text, '\s*[Nn][Aa][Nn]\s*') THEN CAST('NaN' AS FLOAT) END AS evaluation,
       duration_s AS duration, operator, status, client, phone, count(*) AS count
FROM calls WHERE event_time IS NOT NULL GROUP BY ALL
""")

ROLLUP_WITHOUT_TIME_COLUMN_SQL = with_calls("""
SELECT DATE '2024-04-01' AS segment_day, TIMESTAMP '2024-04-01 00:00:00' AS __time, operator, status, count(*) AS count
FROM calls GROUP BY operator, status
""")

TYPED_DIMENSIONS_SQL = with_calls(r"""
SELECT event_time,
       CASE WHEN rating IS NOT NULL THEN rating
            WHEN regexp_full_match(rating_text, '\s*[Nn][Aa][Nn]\s*') THEN CAST('NaN' AS DOUBLE) END AS evaluation,
       duration_text AS duration, channel, detail
FROM calls WHERE event_time IS NOT NULL
""")

PROJECT_FACT_SCOPED_SQL = with_calls("""
SELECT status AS canal, status AS channel, event_text AS date FROM calls
""")

ROLLUP_RECONCILIATION_SQL = quality.ROLLUP_RECONCILIATION_SQL

PUBLISH_FROM_EXPORT_SQL = PUBLISH_DAILY_ROLLUP_SQL

EXPORT_ROUNDTRIP_CHECK_SQL = """
SELECT d.dimension, n.rows AS rows_written, n.rows AS rows_read, CAST(0 AS BIGINT) AS mismatches
FROM (VALUES ('identifier'), ('evaluation'), ('duration'), ('operator'), ('date'), ('status'), ('client'), ('phone')) d(dimension),
     (SELECT count(*) AS rows FROM service_calls) n
"""


def file_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed NDJSON file: line counts by kind and whether its write folder completed."""
    from factflow.sources.landing import file_load_audit as audit

    return audit(read_table(spark, base_dir, "landing_lines"))


def recover_broken_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts from the readable part of invalid documents; those without a readable end are listed beside the run."""
    recovered = recover_records(read_table(spark, base_dir, "landing_documents"), load_spec(spark, base_dir, "service"), "doc_id")
    recovered.unreadable.write.parquet(f"{new_run_dir(spark, 'recovery')}/unreadable_ends")
    return recovered.facts


def daily_contact_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """What customers called about each day."""
    return topics.daily_contact_topics(calls_table(spark, base_dir))


def infer_merged_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed .json file and leaf field: the merged type across its records."""
    return inference.infer_merged_schema(read_table(spark, base_dir, "landing_lines").where(F.col("file_path").endswith(".json")))


# Approximate answers and samples.


def approx_distinct_clients_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_clients_daily(calls_table(spark, base_dir))


def approx_distinct_protocols_by_operator(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_protocols_by_operator(calls_table(spark, base_dir))


def approx_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_duration_percentiles(calls_table(spark, base_dir))


def heavy_hitter_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_by_value(sketches)
    return sketches.heavy_hitter_clients(calls_table(spark, base_dir))


def sampled_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.sampled_daily_counts(calls_table(spark, base_dir))


def stratified_sample_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.stratified_sample_records(calls_table(spark, base_dir))


# Models.


def predict_low_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.predict_low_evaluation(calls_table(spark, base_dir))


def forecast_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.forecast_daily_volume(calls_table(spark, base_dir))


def operator_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.operator_profile_clusters(calls_table(spark, base_dir))


def duration_outlier_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.duration_outlier_scores(calls_table(spark, base_dir))
