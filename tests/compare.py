"""Compare a Spark result with the same statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from branchlytics.sources.tables import SCHEMAS


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "f" or b[0] == "f":
        try:
            fa, fb = float(a[1]), float(b[1])
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "n" and b[0] == "n":
        return Decimal(a[1]) == Decimal(b[1])
    return False


def assert_same(spark_df, sql: str, data_dir: str, check_columns: bool = True) -> int:
    """Assert the Spark DataFrame and the DuckDB statement give the same bag of rows."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows), normalise(d_rows)
    assert len(a) == len(b), f"row count spark={len(a)} duckdb={len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(a)
