"""Compare a Spark result with rows computed by reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np

TABLES = ("service_calls", "landing_lines", "landing_documents", "fact_specs", "published_rollup")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    cg, cw = Counter(map(repr, got)), Counter(map(repr, want))
    missing = cw - cg
    extra = cg - cw
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"missing {list(missing.items())[:5]}; unexpected {list(extra.items())[:5]}"
    )
