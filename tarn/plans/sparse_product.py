"""Sparse matrix queries: text cells -> typed cells -> product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import matrix as mx
from tarn.session import run_path
from tarn.sources.sinks import sink_matrix, sink_report
from tarn.sources.tables import read_table
from tarn.sources.text import scan_matrix


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def matrix_cells_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid cells (line_id, matrix, i, j, v); bad lines dropped, nothing summed."""
    return mx.matrix_cells(_raw(spark, data_dir))


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix row as a sorted array of (j, v)."""
    return mx.matrix_rows(mx.matrix_cells(_raw(spark, data_dir)))


def product(spark: SparkSession, data_dir: str) -> DataFrame:
    """A x B, zero cells dropped."""
    a, b, _ = store_operands(spark, _raw(spark, data_dir), run_path(spark, "product"))
    return mx.multiply(a, b)


def store_operands(spark: SparkSession, raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, dict]:
    """Parse each line once and store both operands, repeats summed; also the number of rejected lines by matrix.

    Rejected lines have no indices.  Each counts as one, so that the sums of an operand also hold their number.
    """
    parsed = mx.parse_cells(raw).withColumn("v", F.coalesce("v", F.lit(1.0)))
    sums = {name: stored_cells(mx.operand(parsed, name), f"{folder}/{name}") for name in ("a", "b")}
    a, b = (cells.filter("i is not null") for cells in sums.values())
    others = mx.rejected_lines(raw.filter("matrix is null or matrix not in ('a', 'b')"))
    rejected = {r["matrix"]: r["rejected"] for r in others.collect()}
    for name, cells in sums.items():
        rejected |= {name: int(r["v"]) for r in cells.filter("i is null").collect()}
    return a, b, rejected


def stored_cells(cells: DataFrame, folder: str) -> DataFrame:
    cells.write.mode("overwrite").parquet(folder)
    return cells.sparkSession.read.parquet(folder)


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole product job: product cells, written as ordered ``i, j, v`` text with a count report.

    The cell text is parsed once into a stored table of summed operand cells;
    the product is written as globally ordered text (range-partitioned sort,
    many files) and the returned table is read back from that text.
    """
    out_dir = run_path(spark, "matrix_multiply")
    a, b, rejected = store_operands(spark, _raw(spark, data_dir), out_dir + "/operands")
    sink_matrix(mx.multiply(a, b), out_dir + "/product")
    parts = F.split(F.col("value"), ", ")
    result = spark.read.text(out_dir + "/product").select(
        F.get(parts, 0).cast("bigint").alias("i"),
        F.get(parts, 1).cast("bigint").alias("j"),
        F.get(parts, 2).cast("double").alias("v"),
    )
    counts = {r["matrix"]: r["cells"] for r in mx.matrix_counts(a, b, result).collect()}
    sink_report(spark, {"cells": counts, "rejected_lines": rejected}, out_dir + "/report")
    return result


def multiply_text_files(spark: SparkSession, left: str, right: str, out_dir: str) -> DataFrame:
    """Multiply two matrices stored as ``row, col, value`` text and write the product as such text to ``out_dir``."""
    folder = run_path(spark, "multiply_text_files")
    sums = [scan_matrix(spark, path).groupBy("i", "j").agg(F.sum("v").alias("v")) for path in (left, right)]
    a, b = (stored_cells(cells, f"{folder}/{name}") for name, cells in zip("ab", sums))
    sink_matrix(mx.multiply(a, b), out_dir)
    return scan_matrix(spark, out_dir, "product").select("i", "j", "v")


def matrix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cells of a, b and their product."""
    a, b, _ = store_operands(spark, _raw(spark, data_dir), run_path(spark, "matrix_counts"))
    return mx.matrix_counts(a, b, mx.multiply(a, b))


def matrix_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """A times the vector of b's row sums.

    Repeated cells add up in the sums of either side, so they are not summed in a shuffle of their own.
    """
    cells = mx.matrix_cells(_raw(spark, data_dir))
    x = cells.where(F.col("matrix") == "b").groupBy(F.col("i").alias("j")).agg(F.sum("v").alias("v"))
    return mx.matrix_vector(cells.where(F.col("matrix") == "a"), x)


# Checking SQL (DuckDB dialect) over the raw ``matrix_cells`` table, used by
# the tests to check the queries above.
PARSED_CELLS_SQL = r"""
WITH split_lines AS (
  SELECT line_id, matrix, string_split(line, ',') AS p FROM matrix_cells
), fields AS (
  SELECT line_id, matrix, len(p) AS n,
         regexp_replace(p[1], '^[ \t]+|[ \t]+$', '', 'g') AS fi,
         regexp_replace(p[2], '^[ \t]+|[ \t]+$', '', 'g') AS fj,
         regexp_replace(p[3], '^[ \t]+|[ \t]+$', '', 'g') AS fv
  FROM split_lines
)
SELECT line_id, matrix,
       CAST(CAST(fi AS DOUBLE) AS BIGINT) AS i,
       CAST(CAST(fj AS DOUBLE) AS BIGINT) AS j,
       CAST(fv AS DOUBLE) AS v
FROM fields
WHERE n = 3
  AND regexp_full_match(fi, '\+?[0-9]+(\.0*)?') AND TRY_CAST(fi AS DOUBLE) < 9007199254740992
  AND regexp_full_match(fj, '\+?[0-9]+(\.0*)?') AND TRY_CAST(fj AS DOUBLE) < 9007199254740992
  AND regexp_full_match(fv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(fv AS DOUBLE))
"""

_OPERANDS_SQL = f"""
WITH cells AS ({PARSED_CELLS_SQL}),
a AS (SELECT i, j, sum(v) AS v FROM cells WHERE matrix = 'a' GROUP BY i, j),
b AS (SELECT i, j, sum(v) AS v FROM cells WHERE matrix = 'b' GROUP BY i, j)
"""

PRODUCT_SQL = _OPERANDS_SQL + """
SELECT a.i AS i, b.j AS j, sum(a.v * b.v) AS v
FROM a JOIN b ON a.j = b.i
GROUP BY a.i, b.j
HAVING sum(a.v * b.v) <> 0
"""

MATRIX_ROWS_SQL = f"""
WITH cells AS ({PARSED_CELLS_SQL}),
summed AS (SELECT matrix, i, j, sum(v) AS v FROM cells GROUP BY matrix, i, j)
SELECT matrix, i, list(struct_pack(j := j, v := v) ORDER BY j) AS cells
FROM summed GROUP BY matrix, i
"""

CELL_COUNTS_SQL = _OPERANDS_SQL + """,
c AS (SELECT a.i, b.j FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j HAVING sum(a.v * b.v) <> 0)
SELECT 'a' AS matrix, count(*) AS cells FROM a
UNION ALL SELECT 'b', count(*) FROM b
UNION ALL SELECT 'product', count(*) FROM c
"""

MATRIX_VECTOR_SQL = _OPERANDS_SQL + """,
x AS (SELECT i AS j, sum(v) AS v FROM b GROUP BY i)
SELECT a.i AS i, sum(a.v * x.v) AS v FROM a JOIN x ON a.j = x.j GROUP BY a.i
"""


def matrix_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unparseable cell lines per matrix (empty, wrong field count, bad index or value)."""
    return mx.rejected_lines(_raw(spark, data_dir))
