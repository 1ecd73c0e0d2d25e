"""Data-quality views: re-deliveries, text variants, conversion losses, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factflow.functions import convert as cv
from factflow.operators.calls import call_view
from factflow.operators.project import convert_dimension
from factflow.operators.sql_common import CALLS_CTE, with_calls
from factflow.spec import FactSpec


def redelivery_counts(calls: DataFrame) -> DataFrame:
    """One row per record number: the record (any copy) and how often it arrived."""
    cols = [c for c in calls.columns if c != "record_id"]
    return calls.groupBy("record_id").agg(
        F.first(F.struct(*cols)).alias("record"), F.count(F.lit(1)).alias("copies")
    ).select("record_id", "record.*", "copies")


DROP_REDELIVERED_RECORDS_SQL = """
SELECT record_id, any_value(received_at) AS received_at, any_value(source_file) AS source_file, count(*) AS copies
FROM service_calls GROUP BY 1
"""


def dimension_text_variants(calls: DataFrame) -> DataFrame:
    """Agent and status texts that differ only by case or surrounding white space.

    One row per dimension and normal form with at least two distinct
    originals: the originals in binary order and the rows carrying any of
    them. The originals per normal form are few, so collecting them is safe.
    """
    v = call_view(calls, ["operator", "status"])
    pairs = v.select(
        F.explode(
            F.array(
                F.struct(F.lit("operator").alias("dimension"), F.col("operator").alias("value")),
                F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
            )
        ).alias("p")
    ).select("p.*").where(F.col("value").isNotNull())
    per_value = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    grouped = per_value.groupBy("dimension", cv.normalized_text(F.col("value")).alias("normal_form")).agg(
        F.sort_array(F.collect_list("value")).alias("variants"),
        F.sum("rows").cast("long").alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2)


DIMENSION_TEXT_VARIANTS_SQL = r"""
WITH p AS (
  SELECT 'operator' AS dimension, atendimento.operador AS value FROM service_calls
  UNION ALL SELECT 'status', atendimento.status FROM service_calls),
v AS (SELECT dimension, value, count(*) AS rows FROM p WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normal_form,
       list(value ORDER BY value) AS variants, sum(rows)::BIGINT AS rows
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""


def _time_column(spec: FactSpec) -> tuple[Column, Column]:
    t = spec.time_dimension
    if t is None:
        raise ValueError(f"spec {spec.name!r} has no time column")
    text = F.col(t.value)
    return text, cv.parse_event_time(text.cast("string"), t.format)


def rollup_reconciliation(calls: DataFrame, spec: FactSpec) -> DataFrame:
    """Account for every input row of a daily publish: rolled up, null time or invalid time."""
    spec.validate(calls.schema)
    text, ts = _time_column(spec)
    return calls.select(text.alias("t"), ts.alias("ts")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count("ts").alias("rolled_up"),
        F.count_if(F.col("t").isNull()).alias("null_time"),
        F.count_if(F.col("t").isNotNull() & F.col("ts").isNull()).alias("invalid_time"),
    )


ROLLUP_RECONCILIATION_SQL = with_calls("""
SELECT count(*) AS input_rows, count(event_time) AS rolled_up,
       count(*) FILTER (WHERE event_text IS NULL) AS null_time,
       count(*) FILTER (WHERE event_text IS NOT NULL AND event_time IS NULL) AS invalid_time
FROM calls
""")


def column_quality_profile(calls: DataFrame, spec: FactSpec) -> DataFrame:
    """Per spec column: source nulls, fact nulls, and values lost in conversion.

    The time column's fact value counts as null when it is not a valid time.
    All counters come from one pass over the records, then turn into one
    row per column.
    """
    spec.validate(calls.schema)
    types = {}
    counters = []
    for i, d in enumerate(spec.dimensions):
        src = F.col(d.value)
        if d.is_time:
            out = cv.parse_event_time(src.cast("string"), d.format)
        else:
            if d.value not in types:
                types[d.value] = calls.select(src).schema.fields[0].dataType.simpleString()
            out = convert_dimension(d, src, types[d.value])
        counters.append(F.count_if(src.isNull()).alias(f"s{i}"))
        counters.append(F.count_if(out.isNull()).alias(f"o{i}"))
    totals = calls.agg(*counters)
    rows = ", ".join(f"'{d.name}', s{i}, o{i}" for i, d in enumerate(spec.dimensions))
    long = totals.selectExpr(f"stack({len(spec.dimensions)}, {rows}) AS (dimension, source_nulls, output_nulls)")
    return long.select(
        "dimension", "source_nulls", "output_nulls", (F.col("output_nulls") - F.col("source_nulls")).alias("failed")
    )


COLUMN_QUALITY_PROFILE_SQL = "WITH " + CALLS_CTE + """,
t AS (SELECT
  count(*) FILTER (WHERE protocol IS NULL) AS s_identifier,
  count(*) FILTER (WHERE rating_text IS NULL) AS s_evaluation,
  count(*) FILTER (WHERE rating_text IS NULL OR (rating IS NULL AND NOT regexp_full_match(rating_text, '\\s*NaN\\s*'))) AS o_evaluation,
  count(*) FILTER (WHERE duration_text IS NULL) AS s_duration,
  count(*) FILTER (WHERE duration_s IS NULL) AS o_duration,
  count(*) FILTER (WHERE operator IS NULL) AS s_operator,
  count(*) FILTER (WHERE event_text IS NULL) AS s_date,
  count(*) FILTER (WHERE event_time IS NULL) AS o_date,
  count(*) FILTER (WHERE status IS NULL) AS s_status,
  count(*) FILTER (WHERE client IS NULL) AS s_client,
  count(*) FILTER (WHERE phone IS NULL) AS s_phone
FROM calls),
u AS (
  SELECT 'identifier' AS dimension, s_identifier AS source_nulls, s_identifier AS output_nulls FROM t
  UNION ALL SELECT 'evaluation', s_evaluation, o_evaluation FROM t
  UNION ALL SELECT 'duration', s_duration, o_duration FROM t
  UNION ALL SELECT 'operator', s_operator, s_operator FROM t
  UNION ALL SELECT 'date', s_date, o_date FROM t
  UNION ALL SELECT 'status', s_status, s_status FROM t
  UNION ALL SELECT 'client', s_client, s_client FROM t
  UNION ALL SELECT 'phone', s_phone, s_phone FROM t)
SELECT dimension, source_nulls, output_nulls, output_nulls - source_nulls AS failed FROM u
"""


def record_problems(calls: DataFrame, spec: FactSpec) -> Column:
    """The reasons a record's declared values cannot be converted, in a fixed order.

    ``bad_time`` for a null, empty or invalid event time; ``bad_<name>`` for a
    present duration or numeric column that does not convert. Durations are
    listed before numbers.
    """
    checks = []
    for d in spec.dimensions:
        if d.is_time:
            checks.append((0, "bad_time", cv.parse_event_time(F.col(d.value).cast("string"), d.format).isNull()))
        elif d.fact_kind == "duration_long":
            src = F.col(d.value)
            out = cv.duration_seconds(src.cast("string"), d.type_format or "HH:mm:ss.SSS")
            checks.append((1, f"bad_{d.name}", src.isNotNull() & out.isNull()))
        elif d.fact_kind in ("float", "long"):
            src = F.col(d.value)
            out = cv.number_or_nan(src.cast("string"))
            checks.append((2, f"bad_{d.name}", src.isNotNull() & out.isNull()))
    checks.sort(key=lambda c: c[0])
    flagged = F.array(*[F.when(cond, F.lit(code)) for _, code, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine_bad_records(calls: DataFrame, spec: FactSpec) -> DataFrame:
    """One row per distinct record with at least one conversion problem, with every reason."""
    spec.validate(calls.schema)
    flagged = calls.select("record_id", record_problems(calls, spec).alias("reasons"))
    return flagged.where(F.size("reasons") > 0).dropDuplicates(["record_id"])


QUARANTINE_BAD_RECORDS_SQL = with_calls(r"""
SELECT record_id, list_filter([
         CASE WHEN event_time IS NULL THEN 'bad_time' END,
         CASE WHEN duration_text IS NOT NULL AND duration_s IS NULL THEN 'bad_duration' END,
         CASE WHEN rating_text IS NOT NULL AND rating IS NULL
               AND NOT regexp_full_match(rating_text, '\s*[Nn][Aa][Nn]\s*') THEN 'bad_evaluation' END], lambda x: x IS NOT NULL) AS reasons
FROM dcalls
WHERE event_time IS NULL
   OR (duration_text IS NOT NULL AND duration_s IS NULL)
   OR (rating_text IS NOT NULL AND rating IS NULL AND NOT regexp_full_match(rating_text, '\s*[Nn][Aa][Nn]\s*'))
""")
