"""One load over all intakes against counts from plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

from factflow.plans.intakes import load_intakes
from factflow.plans.pipeline import read_rollup
from factflow.sinks.published import write_day_partitions
from factflow.sources.tables import load_spec, read_table


def valid_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def group_of(record):
    """UTC day, operator and status of a record given as a dictionary, whatever the case of its keys."""
    call = {k.lower(): v for k, v in ({k.lower(): v for k, v in record.items()}.get("atendimento") or {}).items()}
    time = call.get("data")
    if not time or not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", time):
        return None
    try:
        day = dt.datetime.strptime(time, "%d/%m/%Y %H:%M:%S").date()
    except ValueError:
        return None
    return day, call.get("operador"), call.get("status")


def test_all_intakes_are_counted_together(spark, sf_mid, scratch_dir):
    tables = [read_table(spark, sf_mid, name) for name in ("service_calls", "landing_lines", "landing_documents")]
    calls, lines, documents = [table.collect() for table in tables]
    records = [r.asDict(recursive=True) for r in calls]
    bad = Counter()
    for r in lines:
        if re.search(r"\.json(\.gz)?$", r.file_path) and r.line and r.line.strip():
            record = valid_json(r.line.strip())
            records += [record] if isinstance(record, dict) else []
            bad["lines"] += not isinstance(record, dict)
    for r in documents:
        body = valid_json(r.body)
        records += body if isinstance(body, list) else [body] if isinstance(body, dict) else []
        bad["documents"] += not isinstance(body, (list, dict))
    groups = Counter(map(group_of, records))
    left_out = groups.pop(None)
    loaded = {day for day, *_ in groups}
    before = read_table(spark, sf_mid, "published_rollup")
    want = dict(groups) | {(r.segment_day, r.operator, r.status): r["count"] for r in before.collect() if r.segment_day not in loaded}

    path, out = f"{scratch_dir}/published", f"{scratch_dir}/out"
    write_day_partitions(before, path)
    daily = load_spec(spark, sf_mid, "service_daily")
    for _ in range(2):  # the second run changes nothing
        result = load_intakes(spark, *tables, load_spec(spark, sf_mid, "service"), daily, path, out)
        found = read_rollup(spark, path, daily).collect()
        assert {(r.segment_day, r.operator, r.status): r["count"] for r in found} == want and len(found) == len(want)
        assert (result.input_rows, result.left_out) == (len(records), left_out)
    assert spark.read.text(f"{out}/export").count() == len(records)
    assert {name: spark.read.parquet(f"{out}/quarantine_{name}").count() for name in ("lines", "documents")} == {n: bad[n] for n in ("lines", "documents")}
