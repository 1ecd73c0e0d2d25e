"""Estimates, samples and models keep their error bounds, with exact values from plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from factflow.operators import sketches
from factflow.plans import service_jobs
from tests.test_keys_and_stale_counts import event_day


@pytest.fixture(scope="module")
def rows(spark, sf_mid):
    """One flat row for each record number, and one for each delivery."""
    delivered = spark.read.parquet(f"{sf_mid}/service_calls.parquet").selectExpr(
        "record_id", "cliente.cpf as client", "atendimento.operador as operator", "atendimento.protocolo as protocol",
        "atendimento.data as time", "atendimento.duracao as duration",
    ).collect()
    return {r.record_id: r for r in delivered}.values(), delivered


def distinct(pairs):
    found = defaultdict(set)
    for key, value in pairs:
        found[key].add(value)
    return {key: len(values) for key, values in found.items()}


def test_distinct_counts(spark, sf_mid, rows):
    clients = distinct((event_day(r.time), r.client) for r in rows[0] if r.client is not None and event_day(r.time))
    found = {r.day: r.clients for r in service_jobs.approx_distinct_clients_daily(spark, sf_mid).collect()}
    assert found.keys() == clients.keys() and all(abs(found[d] - n) <= 0.05 * n for d, n in clients.items())
    protocols = distinct((r.operator, r.protocol) for r in rows[0] if r.operator is not None and r.protocol is not None)
    found = {r.operator: r.protocols for r in service_jobs.approx_distinct_protocols_by_operator(spark, sf_mid).collect()}
    assert found.keys() == protocols.keys() and all(abs(found[o] - n) <= 0.05 * n for o, n in protocols.items())


def test_percentiles(spark, sf_mid, rows):
    lengths = defaultdict(list)
    for r in rows[0]:
        m = re.fullmatch(r"([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\.\d{1,3}", r.duration or "")
        if m and r.operator is not None:
            lengths[r.operator].append(int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]))
    found = service_jobs.approx_duration_percentiles(spark, sf_mid).collect()
    assert {r.operator: r.calls for r in found} == {o: len(v) for o, v in lengths.items()}
    for r in found:
        own, slack = sorted(lengths[r.operator]), max(1, r.calls // 100)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(share * r.calls)
            assert own[max(0, rank - 1 - slack)] <= value <= own[min(r.calls, rank + slack) - 1]


def test_heavy_hitters(spark, sf_mid, rows):
    exact = Counter(r.client for r in rows[0] if r.client is not None)
    total, found = sum(exact.values()), {r.client: r.calls for r in service_jobs.heavy_hitter_clients(spark, sf_mid).collect()}
    assert len(found) == 20 and all(exact[c] <= n <= exact[c] + 0.001 * total for c, n in found.items())
    least = exact.most_common(20)[-1][1] + 0.002 * total
    assert {c for c, n in exact.items() if n > least} <= found.keys()


def test_summary_keeps_every_frequent_key():
    rng = random.Random(6)
    keys = ["often"] * 60 + ["common"] * 45 + [f"k{i}" for i in range(700)]
    rng.shuffle(keys)
    summary: dict = {}
    for at in range(0, len(keys), 50):
        summary = sketches.add_to_summary(summary, Counter(keys[at : at + 50]), 20)
        assert len(summary) <= 20
    assert {"often", "common"} <= summary.keys()
    assert all(n <= keys.count(key) for key, n in summary.items())


def test_samples(spark, sf_mid, rows):
    days = Counter(event_day(r.time) for r in rows[1] if event_day(r.time))
    found = {r.day: r.estimate for r in service_jobs.sampled_daily_counts(spark, sf_mid).collect()}
    assert found.keys() <= days.keys() and abs(sum(found.values()) / sum(days.values()) - 1) < 0.1
    groups = {r.record_id: (event_day(r.time), r.operator) for r in rows[0] if event_day(r.time) and r.operator is not None}
    sample = service_jobs.stratified_sample_records(spark, sf_mid).collect()
    assert all(groups[r.record_id] == (r.day, r.operator) for r in sample)
    assert len({r.record_id for r in sample}) == len(sample)
    assert Counter((r.day, r.operator) for r in sample) == {g: min(5, n) for g, n in Counter(groups.values()).items()}


def test_forecast(spark, sf_mid, rows):
    volume = Counter(event_day(r.time) for r in rows[0])
    found = {r.day: r.forecast for r in service_jobs.forecast_daily_volume(spark, sf_mid).collect()}
    assert found.keys() == {dt.date(2024, 3, 18) + dt.timedelta(i) for i in range(14)}
    assert sum(abs(f - volume[d]) / volume[d] for d, f in found.items()) / 14 <= 0.2


def is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_file_audit(spark, sf_mid):
    files, complete = defaultdict(list), set()
    for r in spark.read.parquet(f"{sf_mid}/landing_lines.parquet").collect():
        folder, name = r.file_path.rsplit("/", 1)
        if name == "_SUCCESS":
            complete.add(folder)
        else:
            files[r.file_path] += [r.line or ""] if r.line_no > 0 else []
    want = set()
    for path, lines in files.items():
        filled = [line.strip() for line in lines if line.strip()]
        valid = sum(map(is_object, filled))
        want.add((path, len(lines), len(lines) - len(filled), valid, len(filled) - valid, path.rsplit("/", 1)[0] in complete))
    assert set(map(tuple, service_jobs.file_load_audit(spark, sf_mid).collect())) == want
