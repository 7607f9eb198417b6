"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "dump_lines",
    "matrix_cells",
    "salaries",
    "batting",
    "player_tags",
    "checklists",
    "checklists_new",
]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(spark_rows, duck: list[tuple], tol: float = 1e-9) -> None:
    """Multiset equality with a relative tolerance on doubles."""
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((_norm(tuple(r)) for r in duck), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, tol), f"rows differ: {a} vs {b}"
