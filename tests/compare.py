"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

from decimal import Decimal

import duckdb
from pyspark.sql import Row

from meteolake.plans import reference_sql

BASE_TABLES = ("stations", "history_records", "api_snapshots", "observations", "reading_messages")


def duckdb_result(data_dir: str, name: str, sql: str | None = None) -> tuple[list[str], list[tuple]]:
    """(columns, rows) of a reference statement over the tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BASE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql or reference_sql.statement(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=tol, abs_tol=tol)
    return a == b


def diff(spark_df, reference: tuple[list[str], list[tuple]], tol: float = 1e-9,
         ignore: tuple[str, ...] = ()) -> str | None:
    """None when both hold the same rows in any order (floats within ``tol``), else a description."""
    ref_cols, ref_rows = reference
    cols = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        return f"reference lacks columns {missing}"
    idx = [ref_cols.index(c) for c in cols]
    a = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in idx) for r in ref_rows), key=_sort_key)
    if len(a) != len(b):
        return f"spark {len(a)} rows vs reference {len(b)}; first spark {a[:2]}; first reference {b[:2]}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, tol) for p, q in zip(x, y)):
            return f"first differing row: spark {x} vs reference {y}"
    return None
