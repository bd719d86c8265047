"""Runs checking SQL in DuckDB over a folder of Parquet tables and compares results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = [
    "dump_lines", "page_edits", "rank_state", "ranking_lines", "namespaces",
    "part", "lineitem", "region",
]


def duck(table_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(table_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(table_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, cols, duck_rows, key=None, rel=1e-9):
    """Compares Spark rows with DuckDB rows as multisets (sorted on ``key`` columns)."""
    s = [tuple(_norm(r[c]) for c in cols) for r in spark_rows]
    d = [tuple(_norm(x) for x in r) for r in duck_rows]
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    if key is None:
        idx = list(range(len(cols)))
    else:
        idx = [cols.index(k) for k in key]

    def sort_key(row):
        return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in (row[i] for i in idx))

    s.sort(key=sort_key)
    d.sort(key=sort_key)
    for a, b in zip(s, d):
        for x, y, c in zip(a, b, cols):
            assert _close(x, y, rel), f"column {c}: spark {a} vs duckdb {b}"
