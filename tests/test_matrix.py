"""Sparse matrix parsing and products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn.operators import matrix as mx
from tarn.plans import sparse_product as sp
from tests.compare import assert_same_rows, data_dir, duck_rows


def cells(spark, rows):
    return spark.createDataFrame(rows, "i long, j long, v double")


def test_worked_product(spark):
    a = cells(spark, [(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)])
    b = cells(spark, [(0, 0, 4.0), (0, 1, 2.0), (1, 0, 5.0), (1, 1, -1.0)])
    got = {(r["i"], r["j"]): r["v"] for r in mx.multiply(a, b).collect()}
    assert got == {(0, 0): 14.0, (1, 0): 15.0, (1, 1): -3.0}


def test_times_identity_and_numpy(spark):
    rng = np.random.default_rng(3)
    dense_a = np.where(rng.random((30, 20)) < 0.2, rng.integers(1, 40, (30, 20)) / 4.0, 0.0)
    dense_b = np.where(rng.random((20, 25)) < 0.3, rng.integers(-40, 40, (20, 25)) / 4.0, 0.0)
    a = cells(spark, [(int(i), int(j), float(dense_a[i, j])) for i, j in zip(*np.nonzero(dense_a))])
    b = cells(spark, [(int(i), int(j), float(dense_b[i, j])) for i, j in zip(*np.nonzero(dense_b))])
    ident = cells(spark, [(k, k, 1.0) for k in range(20)])
    same = {(r["i"], r["j"]): r["v"] for r in mx.multiply(a, ident).collect()}
    assert same == {(int(i), int(j)): float(dense_a[i, j]) for i, j in zip(*np.nonzero(dense_a))}
    want = dense_a @ dense_b
    got = {(r["i"], r["j"]): r["v"] for r in mx.multiply(a, b).collect()}
    assert got == {(int(i), int(j)): float(want[i, j]) for i, j in zip(*np.nonzero(want))}


def test_heavy_inner_indices_are_split_on_both_sides(spark):
    rng = np.random.default_rng(8)
    dense_a, dense_b = np.zeros((80, 5)), np.zeros((5, 60))
    dense_a[:, 2], dense_b[2], dense_a[3], dense_b[4, 7] = rng.integers(1, 9, 80), rng.integers(1, 9, 60), 2, 5
    a = cells(spark, [(int(i), int(j), float(dense_a[i, j])) for i, j in zip(*np.nonzero(dense_a))])
    b = cells(spark, [(int(i), int(j), float(dense_b[i, j])) for i, j in zip(*np.nonzero(dense_b))])
    left = a.select("i", F.col("j").alias("m"), F.col("v").alias("x"))
    right = b.select(F.col("i").alias("m"), F.col("j").alias("k"), F.col("v").alias("y"))
    heavy = mx.heavy_indices(left, right, 400)
    assert [tuple(r) for r in heavy.collect()] == [(2, 4, 3)]
    for side, key, own, other, most in ((left, "i", "rows", "columns", 40), (right, "k", "columns", "rows", 40)):
        dealt = mx._dealt(side.join(heavy, "m", "left"), key, own, other)
        assert max(r["count"] for r in dealt.where("m = 2").groupBy("rows", "columns").count().collect()) <= most
    want = dense_a @ dense_b
    got = {(r["i"], r["j"]): r["v"] for r in mx.multiply(a, b, task_terms=400).collect()}
    assert got == {(int(i), int(j)): float(want[i, j]) for i, j in zip(*np.nonzero(want))}


def test_parse_rules(spark):
    raw = spark.createDataFrame(
        [
            (1, "a", "1, 2, 3.5"),
            (2, "a", " 4.0 ,5,\t-1e2 "),
            (3, "a", ""),
            (4, "a", "1, 2"),
            (5, "a", "1, 2, 3, 4"),
            (6, "a", "1, 2, n/a"),
            (7, "a", "1.5, 2, 3"),
            (8, "a", "-1, 2, 3"),
            (9, "b", "1, 2, 3"),
        ],
        "line_id long, matrix string, line string",
    )
    got = {r["line_id"]: (r["i"], r["j"], r["v"]) for r in mx.matrix_cells(raw).collect()}
    assert got == {1: (1, 2, 3.5), 2: (4, 5, -100.0), 9: (1, 2, 3.0)}
    rejected = {r["matrix"]: r["rejected"] for r in mx.rejected_lines(raw).collect()}
    assert rejected == {"a": 6}


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_line_is_matched_and_split_once(spark):
    raw = spark.createDataFrame([(1, "a", "1, 2, 3.5")], "line_id long, matrix string, line string")
    plan = optimized(mx.parse_cells(raw))
    assert (plan.count("RLIKE"), plan.count("split(")) == (1, 1)


def test_heavy_indices_count_both_sides_in_one_aggregate(spark):
    left = spark.createDataFrame([(i, m) for i in range(6) for m in (1, 2, None)], "i long, m long")
    right = spark.createDataFrame([(m, k) for k in range(5) for m in (1, 3, None)], "m long, k long")
    heavy = mx.heavy_indices(left, right, 16)
    assert [tuple(r) for r in heavy.collect()] == [(1, 2, 2)]
    assert "Join" not in optimized(heavy)


def test_operands_come_straight_from_the_text(spark, tmp_path):
    lines = [("a", "1, 2, 3.5"), ("a", "1.0,2,0.5"), ("a", "0, 0, 0"), ("a", "1, 2"), ("a", None), ("b", "2, 5, 1"), ("b", ""), (None, "x"), (None, "1, 1, 1"), ("c", "1, 1, 1"), ("", "?")]
    raw = spark.createDataFrame([(k, *x) for k, x in enumerate(lines)], "line_id long, matrix string, line string")
    a, b, rejected = sp.store_operands(spark, raw, f"{tmp_path}/some")
    assert sorted(map(tuple, a.collect())) == [(0, 0, 0.0), (1, 2, 4.0)]
    assert [tuple(r) for r in b.collect()] == [(2, 5, 1.0)]
    assert rejected == {"a": 2, "b": 1, None: 1, "": 1}
    assert sorted(p.name for p in (tmp_path / "some").iterdir()) == ["a", "b"]
    a, b, rejected = sp.store_operands(spark, raw.limit(0), f"{tmp_path}/none")
    assert (a.count(), b.count(), rejected) == (0, 0, {})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (sp.matrix_cells_parsed, sp.PARSED_CELLS_SQL),
        (sp.matrix_multiply, sp.PRODUCT_SQL),
        (sp.matrix_rows, sp.MATRIX_ROWS_SQL),
        (sp.matrix_counts, sp.CELL_COUNTS_SQL),
        (sp.matrix_vector, sp.MATRIX_VECTOR_SQL),
    ],
)
def test_matches_checking_sql(spark, folder, query, sql):
    path = data_dir(folder)
    _, expected = duck_rows(sql, path)
    assert_same_rows(query(spark, path).collect(), expected)
