"""Order-insensitive comparison of result rows, tolerant to floating-point noise."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v) for v in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(actual, expected, columns):
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert same_value(x, y), f"row {i} column {c}: {x!r} != {y!r}\n got {ra}\n want {re_}"


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    import glob
    import os

    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
