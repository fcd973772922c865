"""Helpers comparing a query's rows with its reference SQL run by DuckDB."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

VIEWS = (
    "call_records", "call_files", "stored_calls", "call_facts", "agent_summary",
    "daily_summary", "events", "conversations", "documents",
)


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    for name in VIEWS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got, expected, ordered=False, tol=1e-9):
    got, expected = normalise(got), normalise(expected)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert len(a) == len(b), f"row {i}: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(x - y) <= tol * max(1.0, abs(y)), f"row {i}: {a} vs {b}"
            else:
                assert x == y, f"row {i}: {a} vs {b}"
