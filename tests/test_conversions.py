"""Column conversions, spec rules and projections on rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from factflow.functions import convert as cv
from factflow.operators.project import dimension_columns, project_fact
from factflow.operators.rollup import rollup_daily_count
from factflow.spec import FactSpec, SpecError

SERVICE_SPEC = {
    "type": "json",
    "fact": {
        "name": "service",
        "dimensions": [
            {"name": "identifier", "value": "atendimento.protocolo"},
            {"name": "evaluation", "value": "atendimento.avaliacao", "type": "float"},
            {"name": "duration", "value": "atendimento.duracao",
             "type": {"source": "duration", "format": "HH:mm:ss.SSS", "destination": "long"}},
            {"name": "operator", "value": "atendimento.operador"},
            {"name": "date", "value": "atendimento.data", "isTimeDimension": True, "format": "dd/MM/yyyy HH:mm:ss"},
            {"name": "status", "value": "atendimento.status"},
            {"name": "client", "value": "cliente.cpf"},
            {"name": "phone", "value": "atendimento.telefoneDiscado"},
        ],
    },
}

RECORD = (
    "atendimento struct<protocolo string, avaliacao string, duracao string, operador string, data string, "
    "status string, telefoneDiscado string>, cliente struct<cpf string>, extra string"
)

# Made-up call records: six golden rows with an impossible date, a missing
# client object, non-numeric ratings and out-of-range durations.
GOLDEN = [
    (("P1", "4.5", "00:05:30.999", "Ana", "01/02/2021 10:00:00", "closed", "555-0101"), ("001",), "x"),
    (("P1", "4.5", "00:05:30.001", "Ana", "01/02/2021 23:59:59", "closed", "555-0101"), ("001",), "x"),
    (("P1", "4.5", "00:05:30.000", "Ana", "02/02/2021 00:00:00", "closed", "555-0101"), ("001",), "x"),
    (("P2", None, "23:59:59.999", "João", "02/02/2021 08:00:00", "open", None), None, "x"),
    (("P3", "n/a", "25:00:00.000", "Ana", "02/02/2021 09:00:00", "open", "555-0103"), ("003",), "x"),
    (("P4", "3", "00:00:00.000", "Ana", "31/02/2021 10:00:00", "open", "555-0104"), ("004",), "x"),
]


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_golden_fact_and_rollup(spark):
    spec = FactSpec.from_dict(SERVICE_SPEC)
    fact = project_fact(spark.createDataFrame(GOLDEN, RECORD), spec)
    assert fact.columns == spec.names
    rows = fact.collect()
    assert [r["evaluation"] for r in rows] == [4.5, 4.5, 4.5, None, None, 3.0]
    assert [r["duration"] for r in rows] == [330, 330, 330, 86399, None, 0]
    assert rows[3]["client"] is None
    typed = dimension_columns(fact, spec).select("event_time", "identifier")
    rollup = rollup_daily_count(typed, ["identifier"])
    got = sorted((str(r["segment_day"]), r["identifier"], r["count"]) for r in rollup.collect())
    assert got == [("2021-02-01", "P1", 2), ("2021-02-02", "P1", 1), ("2021-02-02", "P2", 1), ("2021-02-02", "P3", 1)]


def test_float_conversion_edges(spark):
    got = one_column(spark, ["4.7", ".5", "1e3", " 3 ", "NaN", "4,5", "abc", "", None], lambda c: cv.cast_float(c))
    assert got[:4] == [pytest.approx(4.7), 0.5, 1000.0, 3.0]
    assert math.isnan(got[4])
    assert got[5:] == [None, None, None, None]


def test_long_conversion_edges(spark):
    got = one_column(
        spark,
        ["4.7", "-4.7", "+4", "4.", ".5", "9007199254740993", "1e3", "4,5", "4.7.1", "9223372036854775808", ""],
        lambda c: cv.cast_long(c),
    )
    assert got == [4, -4, 4, 4, 0, 9007199254740993, None, None, None, None, None]


def test_duration_edges(spark):
    got = one_column(
        spark,
        ["00:00:00.000", "00:05:30.999", "00:05:30.5", "23:59:59.999", "24:00:00.000", "00:61:00.000", "00:05:30", "0:05:30.000"],
        lambda c: cv.duration_seconds(c, "HH:mm:ss.SSS"),
    )
    assert got == [0, 330, 330, 86399, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_event_time_is_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        values = ["01/02/2021 10:00:00", "29/02/2020 23:59:59", "31/12/1969 23:59:59", "31/02/2021 10:00:00", "1/2/2021 10:00:00", "2021-02-01"]
        secs = one_column(spark, values, lambda c: F.unix_seconds(cv.parse_event_time(c, "dd/MM/yyyy HH:mm:ss")))
        days = one_column(spark, values, lambda c: cv.utc_day(cv.parse_event_time(c, "dd/MM/yyyy HH:mm:ss")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    utc = dt.timezone.utc
    assert secs[:3] == [
        int(dt.datetime(2021, 2, 1, 10, tzinfo=utc).timestamp()),
        int(dt.datetime(2020, 2, 29, 23, 59, 59, tzinfo=utc).timestamp()),
        -1,
    ]
    assert secs[3:] == [None, None, None]
    assert days[:3] == [dt.date(2021, 2, 1), dt.date(2020, 2, 29), dt.date(1969, 12, 31)]


def test_conversions_hold_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = one_column(spark, ["4.7", "abc", "24:00:00.000"], lambda c: cv.cast_long(c))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [4, None, None]


def test_scoped_projection_reads_earlier_output(spark):
    spec = FactSpec.from_dict({"fact": {"name": "s", "dimensions": [{"name": "a", "value": "b"}, {"name": "c", "value": "a"}]}})
    row = project_fact(spark.createDataFrame([(1, 2)], "a int, b int"), spec).collect()[0]
    assert (row["a"], row["c"]) == ("2", "2")


def test_unknown_type_is_text_in_fact_and_double_downstream(spark):
    spec = FactSpec.from_dict(
        {"fact": {"name": "t", "dimensions": [
            {"name": "date", "value": "d", "isTimeDimension": True, "format": "dd/MM/yyyy HH:mm:ss"},
            {"name": "v", "value": "v", "type": "double"}]}}
    )
    fact = project_fact(spark.createDataFrame([("01/02/2021 10:00:00", " 2.5 ")], "d string, v string"), spec)
    assert fact.schema["v"].dataType.simpleString() == "string"
    typed = dimension_columns(fact, spec).collect()[0]
    assert typed["v"] == 2.5


@pytest.mark.parametrize(
    "spec,rule",
    [
        ({"name": "x", "dimensions": [{"name": "a", "value": "a", "type": {"source": "percent", "destination": "float"}}]}, "unknown_source"),
        ({"name": "x", "dimensions": [{"name": "a", "value": "a", "isTimeDimension": True}, {"name": "b", "value": "a", "isTimeDimensions": True}]}, "two_time_columns"),
        ({"name": "x", "dimensions": [{"name": "a", "value": "a"}, {"name": "a", "value": "b"}]}, "repeated_name"),
        ({"name": "x", "dimensions": [{"name": "count", "value": "a"}]}, "reserved_name"),
        ({"name": "x", "dimensions": [{"name": "q", "value": "a.missing"}]}, "missing_path"),
    ],
)
def test_spec_rules(spark, spec, rule):
    schema = spark.createDataFrame([], "a struct<x string>, b string").schema
    error = FactSpec.from_dict({"fact": spec}).first_error(schema)
    assert error is not None and error.rule == rule
    with pytest.raises(SpecError):
        FactSpec.from_dict({"fact": spec}).validate(schema)
