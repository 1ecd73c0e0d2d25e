"""Types of landed fields, merged over made-up records and over delivered files."""

from __future__ import annotations

import json
from collections import defaultdict

from factflow.plans import service_jobs


def test_delivered_files(spark, sf_mid):
    values = defaultdict(set)

    def walk(file, record, above=()):
        for name, value in record.items():
            if isinstance(value, dict):
                walk(file, value, (*above, name.lower()))
            else:
                values[file, ".".join((*above, name.lower()))].add(type(value))

    for r in spark.read.parquet(f"{sf_mid}/landing_lines.parquet").where("file_path like '%.json' and line is not null").collect():
        try:
            record = json.loads(r.line)
        except ValueError:
            continue
        walk(r.file_path, record)
    want = {key: {frozenset([int]): "bigint", frozenset([float]): "double", frozenset([int, float]): "double"}.get(frozenset(kinds - {type(None)}), "string")
            for key, kinds in values.items()}
    found = service_jobs.infer_merged_schema(spark, sf_mid)
    assert {(r.file_path, r.path): r.data_type for r in found.collect()} == want
