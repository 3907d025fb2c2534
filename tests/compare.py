"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LANDING_TABLES = ("invoices", "organizations", "invoice_updates", "monitors", "quality_rules", "payments")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable plain value: structs become tuples, instants naive UTC."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (float, Decimal)):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9):
    """Return a list of mismatch descriptions (empty when the rows agree)."""
    a = [tuple(norm(x) for x in r) for r in spark_rows]
    b = [tuple(norm(x) for x in r) for r in duck_rows]
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    return [f"spark {x} != sql {y}" for x, y in bad[:5]] + ([f"... {len(bad)} mismatches"] if bad else [])
