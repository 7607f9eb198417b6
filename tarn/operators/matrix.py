"""Sparse matrices stored as flat (i, j, v) cells.

The product never groups a matrix into rows: cells are joined on the inner
index and partial sums are aggregated per output cell, so a hot row or a hot
inner index only meets map-side partial aggregation and skew-split joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.numbers import DECIMAL_PATTERN, WHOLE_PATTERN

_BLANKS = r"[ \t]*"
# One match of the whole line: two whole numbers and a decimal number, each between optional blanks.
_CELL_PATTERN = "^" + ",".join(
    _BLANKS + p.removeprefix("^").removesuffix(r"\z") + _BLANKS for p in (WHOLE_PATTERN, WHOLE_PATTERN, DECIMAL_PATTERN)
) + r"\z"


def _numbers(cells: DataFrame, line_col: str) -> DataFrame:
    """Row, column and value of each cell's text as doubles ``i``, ``j`` and ``v``, and whether they are valid (``ok``).

    Each step has a projection of its own, so that a line is split once and each number is read once.
    """
    line = F.col(line_col)
    fields = cells.select("line_id", "matrix", F.when(line.rlike(_CELL_PATTERN), F.split(line, ",")).alias("fields"))
    # The casts skip blanks around a number, so fields need no trimming of their own.
    numbers = [F.get("fields", F.lit(k)).try_cast("double").alias(name) for k, name in enumerate("ijv")]
    within = (F.col("i") < F.lit(2.0**53)) & (F.col("j") < F.lit(2.0**53)) & (F.abs("v") < F.lit(float("inf")))
    return fields.select("line_id", "matrix", *numbers).withColumn("ok", F.coalesce(within, F.lit(False)))


def _typed() -> dict[str, Column]:
    """The numbers of a valid cell in their own types."""
    return {"i": F.col("i").cast("bigint"), "j": F.col("j").cast("bigint"), "v": F.col("v")}


def parse_cells(cells: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``row, col, value`` text into (line_id, matrix, i, j, v) plus a validity flag.

    A line is valid when it has exactly three comma-separated fields (each
    trimmed of spaces and tabs), whole non-negative indices below 2^53
    (``12`` or ``12.0``) and a finite decimal value.  Other lines have null
    ``i``, ``j`` and ``v``.
    """
    typed = [F.when(F.col("ok"), x).alias(name) for name, x in _typed().items()]
    return _numbers(cells, line_col).select("line_id", "matrix", *typed, "ok")


def matrix_cells(cells: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid cells only: (line_id, matrix, i, j, v); repeated lines give repeated rows."""
    typed = [x.alias(name) for name, x in _typed().items()]
    return _numbers(cells, line_col).where("ok").select("line_id", "matrix", *typed)


def rejected_lines(cells: DataFrame) -> DataFrame:
    """Number of unparseable lines per matrix."""
    return parse_cells(cells).filter(~F.col("ok")).groupBy("matrix").agg(F.count("*").alias("rejected"))


def summed_cells(cells: DataFrame) -> DataFrame:
    """Repeated (matrix, i, j) cells added into one: (matrix, i, j, v)."""
    return cells.groupBy("matrix", "i", "j").agg(F.sum("v").alias("v"))


def operand(cells: DataFrame, name: str) -> DataFrame:
    """One matrix as summed (i, j, v) cells."""
    return cells.filter(F.col("matrix") == name).groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_rows(cells: DataFrame) -> DataFrame:
    """(matrix, i, cells): each row as an array of (j, v) sorted by j, repeats summed."""
    return (
        summed_cells(cells)
        .groupBy("matrix", "i")
        .agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("cells"))
    )


def heavy_indices(left: DataFrame, right: DataFrame, task_terms: int) -> DataFrame:
    """(m, rows, columns): the grid for each inner index with over ``task_terms`` products.

    A part holds about the square root of ``task_terms`` cells of either side.
    """
    sides = left.select("m", F.lit(1).alias("n"), F.lit(0).alias("p")).union(right.select("m", F.lit(0), F.lit(1)))
    terms = sides.where("m is not null").groupBy("m").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    parts = [F.ceil(F.col(c) / math.sqrt(task_terms)).cast("int") for c in ("n", "p")]
    return terms.where(F.col("n") * F.col("p") > task_terms).select("m", parts[0].alias("rows"), parts[1].alias("columns"))


def _dealt(cells: DataFrame, key: str, own: str, other: str) -> DataFrame:
    """Each cell in its part ``own`` by ``key``, once for every part ``other`` that it meets."""
    part = F.coalesce(F.pmod(F.xxhash64(key), F.col(own)).cast("int"), F.lit(0))
    every = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
    kept = [c for c in cells.columns if c not in (own, other)]
    return cells.select(*kept, part.alias(own), every.alias(other))


def inner_terms(left: DataFrame, right: DataFrame, task_terms: int = 20_000_000) -> DataFrame:
    """``left`` (``i``, ``m``, ...) joined with ``right`` (``m``, ``k``, ...) on ``m``, with bounded work for each task.

    An index ``m`` that makes over ``task_terms`` pairs is dealt over a grid of
    tasks: its rows of ``left`` are split by ``i`` and those of ``right`` by
    ``k``, and each task gets one part of either.
    """
    heavy = heavy_indices(left, right, task_terms)
    if heavy.isEmpty():
        return left.join(right, "m")
    left = _dealt(left.join(heavy, "m", "left"), "i", "rows", "columns")
    right = _dealt(right.join(heavy, "m", "left"), "k", "columns", "rows")
    return left.join(right, ["m", "rows", "columns"])


def multiply(a: DataFrame, b: DataFrame, keep_zeros: bool = False, task_terms: int = 20_000_000) -> DataFrame:
    """C = A x B over (i, j, v) cells: C[i, k] = sum_j A[i, j] * B[j, k].

    Cells that cancel to exactly zero are dropped unless ``keep_zeros``.  Both
    operands are read more than once, so they should be stored tables.
    """
    left = a.select(F.col("i"), F.col("j").alias("m"), F.col("v").alias("x"))
    right = b.select(F.col("i").alias("m"), F.col("j").alias("k"), F.col("v").alias("y"))
    sums = inner_terms(left, right, task_terms).groupBy("i", "k").agg(F.sum(F.col("x") * F.col("y")).alias("v"))
    product = sums.select("i", F.col("k").alias("j"), "v")
    return product if keep_zeros else product.filter(F.col("v") != 0)


def matrix_vector(a: DataFrame, x: DataFrame, key: str = "j") -> DataFrame:
    """y = A x for cells (i, j, v) and a keyed vector (j, v); zero sums are kept."""
    vec = x.select(F.col(key).alias("j"), F.col("v").alias("x"))
    return a.join(vec, "j").groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("v"))


def matrix_counts(a: DataFrame, b: DataFrame, product: DataFrame) -> DataFrame:
    """Stored cells of both operands and of the product: (matrix, cells)."""
    tagged = (
        a.select(F.lit("a").alias("matrix"))
        .unionByName(b.select(F.lit("b").alias("matrix")))
        .unionByName(product.select(F.lit("product").alias("matrix")))
    )
    return tagged.groupBy("matrix").agg(F.count("*").alias("cells"))
