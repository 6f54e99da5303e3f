"""Compare a Spark result with rows computed by DuckDB from check SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

PROJECT_TABLES = [
    "pos_sales", "calendar_days", "store_master", "product_master", "report_requests", "orders", "lineitem",
]


def duckdb_rows(sql: str, base_path: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = Path(base_path) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, sql: str, base_path: str, rel_tol: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as multisets, matching columns by name."""
    cols, expected = duckdb_rows(sql, base_path)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    mismatches = []
    for ra, re_ in zip(a, e):
        if ra != re_:
            if not all(_close(x, y) for x, y in zip(ra, re_)):
                mismatches.append((ra, re_))
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
    return len(actual)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= max(0.011, 1e-9 * max(abs(x), abs(y)))
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y
