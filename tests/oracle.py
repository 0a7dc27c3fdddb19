"""Compare a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("transactions", "invoice_lines", "transaction_feed", "demand_plans", "inventory_snapshots")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_value(x, y, rel: float = 1e-9) -> bool:
    if isinstance(x, bool) or isinstance(y, bool):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and x is not None and y is not None:
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(same_value(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows (same columns, same values up to float noise)."""
    names, want = run_sql(sql, folder)
    assert spark_df.columns == names, (spark_df.columns, names)
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    w = [tuple(_norm(v) for v in r) for r in want]
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        assert all(same_value(x, y, rel) for x, y in zip(a, b)), (a, b)
    return len(g)
