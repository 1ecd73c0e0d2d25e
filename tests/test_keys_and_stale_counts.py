"""Integer keys and stale published counts, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from factflow.plans import publishing, service_jobs


def to_long(text):
    m = re.fullmatch(r"\s*([+-]?)(\d*)(?:\.(\d*))?\s*", text or "")
    if not m or not (m[2] or m[3]):
        return None
    value = int(m[1] + (m[2] or "0"))
    return value if -(2**63) <= value < 2**63 else None


def event_day(text):
    if not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", text or ""):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S").date()
    except ValueError:
        return None


def test_numeric_keys(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    calls = [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/service_calls.parquet").collect()]
    want = Counter()
    for c in calls:
        a, client = c["atendimento"] or {}, (c["cliente"] or {}).get("cpf")
        want[(to_long(a.get("protocolo")), to_long(client), to_long(a.get("avaliacao")), a.get("data"), a.get("status"))] += 1
    assert Counter(map(tuple, service_jobs.numeric_key_fact(spark, folder).collect())) == want


def test_stale_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    recomputed, published = Counter(), Counter()
    for c in spark.read.parquet(f"{folder}/service_calls.parquet").collect():
        day = event_day(c.atendimento and c.atendimento.data)
        if day:
            recomputed[(day, c.atendimento.operador, c.atendimento.status)] += 1
    for r in spark.read.parquet(f"{folder}/published_rollup.parquet").collect():
        published[(r.segment_day, r.operator, r.status)] += r["count"]
    want = {(*k, published[k], recomputed[k]) for k in published | recomputed if published[k] != recomputed[k]}
    assert set(map(tuple, publishing.stale_published_counts(spark, folder).collect())) == want
