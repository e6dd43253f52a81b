"""Comparing rows of Spark with rows of plain Python or DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sort_key(row):
    key = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 4)
        key.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(key)


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Compare two row multisets; doubles agree within ``rel`` relative difference."""
    a = normalized_rows(actual)
    e = normalized_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def duckdb_rows(tables_dir: str, sql: str, tables=("landed_readings", "station_seed", "station_files", "gauge_readings")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
