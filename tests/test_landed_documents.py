"""Landed documents are kept whatever their size and keys, and the load from a folder is complete."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from factflow.operators.project import project_fact
from factflow.plans import service_jobs
from factflow.plans.pipeline import load_documents
from factflow.spec import FactSpec, SpecError


def spec(*columns, **time) -> FactSpec:
    dims = [{"name": n, "value": v, **({"type": t} if t else {})} for n, v, t in columns]
    return FactSpec.from_dict({"type": "json", "fact": {"name": "calls", "dimensions": [*dims, *([time] if time else [])]}})


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with (gzip.open if name.endswith(".gz") else open)(f"{folder}/{name}", "wt", encoding="utf-8") as file:
        file.write(text)


def test_load_from_a_folder(spark, scratch_dir):
    """Calls made up for the test, one with an agent name that looks like JSON."""
    calls = [{"op": '{"b":1, "a":1.50}', "at": "05/01/2024 10:00:00", "n": 7}, {"OP": "ana", "at": "05/01/2024 11:00:00"}, {"op": "ana", "at": "x"}]
    write(f"{scratch_dir}/in", "a.json", json.dumps(calls[:2]))
    write(f"{scratch_dir}/in", "b.json.gz", json.dumps(calls[2]))
    write(f"{scratch_dir}/in", "broken.json", '[{"op":')
    wanted = spec(("agent", "op", None), ("number", "n", "long"), name="time", value="at", isTimeDimension=True, format="dd/MM/yyyy HH:mm:ss")
    fact, published = load_documents(spark, f"{scratch_dir}/in", wanted, f"{scratch_dir}/out")
    assert sorted((r.agent, r.number) for r in fact.collect()) == [("ana", None), ("ana", None), ('{"b":1, "a":1.50}', 7)]
    assert (published.input_rows, published.left_out) == (3, 1)
    exported = [json.loads(r.value) for r in spark.read.text(f"{scratch_dir}/out/export").collect()]
    assert {"agent": '{"b":1, "a":1.50}', "number": 7, "time": "05/01/2024 10:00:00"} in exported
    assert spark.read.parquet(published.path).agg(F.sum("count")).first()[0] == 2
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 1


def test_a_missing_path_stops_the_load_before_any_write(spark, scratch_dir):
    write(f"{scratch_dir}/in", "a.json", '[{"op": "ana"}]')
    with pytest.raises(SpecError, match="missing_path"):
        load_documents(spark, f"{scratch_dir}/in", spec(("agent", "op.name", None)), f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")


def test_paths_through_lists_and_below_outputs(spark):
    df = spark.createDataFrame([([("a", 1), ("b", 2)], "x")], "contacts array<struct<kind:string,n:int>>, c string")
    row = project_fact(df, spec(("kinds", "contacts.kind", None))).first()
    assert "a" in row.kinds and "b" in row.kinds
    assert spec(("kinds", "contacts.none", None)).first_error(df.schema).rule == "missing_path"
    assert spec(("c", "c", None), ("d", "c.x", None)).first_error(df.schema).rule == "missing_path"


def test_every_valid_spec_gives_a_fact_table(spark, sf_small):
    facts = service_jobs.apply_all_valid_specs(spark, sf_small)
    valid = service_jobs.validate_fact_specs(spark, sf_small).where("valid").select("fact_name").collect()
    calls = spark.read.parquet(f"{sf_small}/service_calls.parquet").count()
    assert {(r.fact_name, r["count"]) for r in facts.groupBy("fact_name").count().collect()} == {(r.fact_name, calls) for r in valid}
    row = json.loads(facts.where("fact_name = 'service_daily'").first().fact)
    assert isinstance(row, dict) and row


def test_paths_through_lists_of_a_landed_document(spark, scratch_dir):
    """Values of all elements in order, with repeats and nulls; a record with one object instead of a list still works."""
    cases = [
        {"id": "a", "Contacts": [{"call": {"status": "open"}}, {"call": None}, {"call": {"status": "open"}}, {"CALL": {"Status": 4}}]},
        {"id": "b", "contacts": []},
        {"id": "c", "contacts": {"call": {"status": "closed"}}},
        {"id": "d"},
        {"id": "e", "contacts": [{"call": [{"status": "x"}, {"status": "y"}]}, {"call": {"status": "z"}}]},
    ]
    write(f"{scratch_dir}/in", "a.json", json.dumps(cases))
    columns = spec(("id", "id", None), ("statuses", "contacts.call.status", "text"))
    fact, _ = load_documents(spark, f"{scratch_dir}/in", columns, f"{scratch_dir}/out", dt.datetime(2024, 1, 1))
    found = {r.id: r.statuses for r in fact.collect()}
    assert found == {"a": "[open, null, open, 4]", "b": "[]", "c": "closed", "d": None, "e": "[x, y, z]"}
    with pytest.raises(SpecError, match="missing_path"):
        load_documents(spark, f"{scratch_dir}/in", spec(("x", "contacts.call.none", None)), f"{scratch_dir}/never")
