"""Broken documents, contact topics and number retention against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from factflow.operators.topics import daily_contact_topics
from factflow.plans import retention, service_jobs
from factflow.sources.recovery import readable_records
from factflow.sources.tables import load_spec


@pytest.mark.parametrize(
    ("body", "records", "stopped_at"),
    [
        ('[{"a": 1}, {"b": {"c": 2}}, {"d": {"e": 3}', ['{"a": 1}', '{"b": {"c": 2}}'], 28),
        ('{"a": 1}\n{"b": "}{"}\n', ['{"a": 1}', '{"b": "}{"}'], None),
        ('[{"a": 1} {"b": 2}]', ['{"a": 1}', '{"b": 2}'], None),
        ('{"a": 1}{"b": 2}', ['{"a": 1}'], 8),
        ('[{"a": 1},, {"b": 2}]', ['{"a": 1}'], 9),
        ('{"a": NaN}', [], 0),
        ('[{"a": 1}] tail', ['{"a": 1}'], 11),
        ("", [], None),
        ("text", [], 0),
    ],
)
def test_reading_stops_where_the_text_no_longer_fits(body, records, stopped_at):
    found, at = readable_records(body)
    assert found == records
    assert (None if at == len(body) else at) == stopped_at


def is_valid(body):
    try:
        return isinstance(json.loads(body), (list, dict))
    except ValueError:
        return False


def test_every_complete_record_of_a_broken_document_is_saved(spark, data_root):
    """Truncated arrays and lines hold no braces within their texts, so complete records can be found by counting."""
    folder = f"{data_root}/sf0.1"
    docs = {r.doc_id: r.body for r in spark.read.parquet(f"{folder}/landing_documents.parquet").collect() if not is_valid(r.body)}
    want = {}
    for doc_id, body in docs.items():
        depth, start, position, quoted = 0, 0, 0, False
        for at, letter in enumerate(re.sub(r"\\.", "__", body)):
            quoted ^= letter == '"'
            if letter == "{" and not quoted:
                start = at if not depth else start
                depth += 1
            elif letter == "}" and not quoted:
                depth -= 1
                if not depth:
                    position += 1
                    record = {k.lower(): v for k, v in json.loads(body[start : at + 1]).items()}
                    want[doc_id, position] = (record.get("atendimento") or {}).get("protocolo")
    assert len(want) > 20
    found = service_jobs.recover_broken_documents(spark, folder)
    assert found.columns == ["doc_id", "position", *load_spec(spark, folder, "service").names]
    assert {(r.doc_id, r.position): r.identifier for r in found.collect()} == want


def without_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) < len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def test_topics_per_day(spark, sf_mid):
    calls = spark.read.parquet(f"{sf_mid}/service_calls.parquet")
    odd = ['{"motivo": 7, "tags": ["x", "x", 1, null]}', '{"motivo": "x", "tags": "x"}', '{"motivo": "y", "a": {"b": 1, "b": 2}}', '{"motivo": "z"} tail']
    # Made-up details beside the delivered ones.
    extra = calls.where("atendimento.data rlike '^05/01/2024 ..:..:..$'").dropDuplicates(["record_id"]).limit(len(odd)).collect()
    rows = [r.asDict(recursive=True) | {"record_id": -i} for i, r in enumerate(extra, 1)]
    for row, detail in zip(rows, odd, strict=True):
        row["atendimento"]["detalhes"] = detail
    calls = calls.unionByName(spark.createDataFrame(rows, calls.schema))
    want = defaultdict(lambda: [0, 0, 0])
    for r in {r.record_id: r for r in calls.collect()}.values():
        try:
            day = dt.datetime.strptime(r.atendimento.data, "%d/%m/%Y %H:%M:%S").date()
            detail = json.loads(r.atendimento.detalhes, object_pairs_hook=without_repeats)
        except (TypeError, ValueError):
            continue
        if not isinstance(detail, dict) or not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", r.atendimento.data):
            continue
        reason = {detail["motivo"]} if isinstance(detail.get("motivo"), str) else set()
        tags = {t for t in detail["tags"] if isinstance(t, str)} if isinstance(detail.get("tags"), list) else set()
        for topic in reason | tags:
            counts = want[day, topic]
            counts[0] += topic in reason
            counts[1] += topic in tags
            counts[2] += 1
    found = {(r.day, r.topic): [r.as_reason, r.as_tag, r.calls] for r in daily_contact_topics(calls).collect()}
    assert found == dict(want) and (dt.date(2024, 1, 5), "x") in found


def test_expired_numbers_leave_the_stored_table_for_good(spark, sf_small, scratch_dir):
    cutoff = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    path = f"{scratch_dir}/records"
    calls = spark.read.parquet(f"{sf_small}/service_calls.parquet")
    calls.write.parquet(path)
    once = retention.expire_stored_numbers(spark, path, cutoff).collect()
    seen = defaultdict(lambda: dt.datetime.min)
    for r in calls.collect():
        for kind, number in (("client", r.cliente and r.cliente.cpf), ("phone", r.atendimento.telefoneDiscado)):
            seen[kind, number] = max(seen[kind, number], r.received_at)

    def kept(kind, number):
        return number if number is not None and seen[kind, number] >= cutoff.replace(tzinfo=None) else None

    want = sorted((r.record_id, kept("client", r.cliente and r.cliente.cpf), kept("phone", r.atendimento.telefoneDiscado)) for r in calls.collect())
    assert sorted(((r.record_id, r.cliente and r.cliente.cpf, r.atendimento.telefoneDiscado) for r in once), key=str) == sorted(want, key=str)
    assert any(r.cliente and r.cliente.cpf is None for r in once)
    again = retention.expire_stored_numbers(spark, path, cutoff)
    assert again.schema == calls.schema and sorted(again.collect(), key=str) == sorted(once, key=str)
    assert again.where(F.col("received_at") < cutoff).count() == calls.where(F.col("received_at") < cutoff).count()
