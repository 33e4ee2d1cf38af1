"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from rxledger.oracle import RAW_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (f"{x:.6f}" if isinstance(x, float) else str(x))) for x in row)


def same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two results are equal as multisets (floats compared with tolerance), else a message."""
    if len(spark_rows) != len(ref_rows):
        return f"row counts differ: spark {len(spark_rows)}, reference {len(ref_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"column counts differ: {len(x)} vs {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            if isinstance(p, float) and isinstance(q, float):
                if not math.isclose(p, q, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i} column {j}: {p} != {q}\n{x}\n{y}"
            elif p != q:
                return f"row {i} column {j}: {p!r} != {q!r}\n{x}\n{y}"
    return None
