"""Compare a Spark result with rows computed by DuckDB or by plain Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "order_messages", "ledger_events", "send_log", "sightings", "spike_labels",
    "verdict_history", "detector_heartbeat", "events", "part",
)


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", Decimal(v).normalize())
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", v)
    return v


def _sort_key(row):
    return tuple(("float", round(x[1], 6)) if isinstance(x, tuple) and x and x[0] == "float" else x
                 for x in row).__repr__()


def same_value(a, b, rel=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "float" and b[0] == "float":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and {a[0], b[0]} == {"float", "num"}:
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(columns, rows, exp_columns, exp_rows, rel=1e-9):
    assert list(columns) == list(exp_columns), f"columns {columns} != {exp_columns}"
    got = sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in exp_rows), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(same_value(x, y, rel) for x, y in zip(g, e)), f"row differs:\n got {g}\n exp {e}"


def assert_matches_sql(df, sql: str, tables: str, rel=1e-9):
    cols, exp = duckdb_rows(sql, tables)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, exp, rel)
