"""Line-oriented text inputs: page dumps, matrix cells and tuple files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_page_dump(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` (a file or a folder tree, plain or bz2) as (line_id, file, line).

    bz2 files are split and decompressed in parallel by Hadoop's codec;
    ``line_id`` is unique per line but not dense.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file"),
        F.col("value").alias("line"),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text lines under ``path`` as (line)."""
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


def scan_tuples(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``(a,b,...)`` lines, as written for fill values, column counts and geo points."""
    body = F.regexp_replace(F.col("value"), r"^\s*\(|\)\s*$", "")
    return spark.read.text(path).select(F.from_csv(body, schema).alias("t")).select("t.*")


def scan_csv(spark: SparkSession, path: str, schema: str, header_token: str | None = None) -> DataFrame:
    """Positional CSV with a fixed schema, split on bare commas with no quoting.

    Header lines are recognised by their first field and dropped wherever they
    occur (files joined together repeat them).
    """
    df = spark.read.schema(schema).option("quote", "").option("escape", "").option("mode", "PERMISSIVE").csv(path)
    if header_token is None:
        return df
    first = df.columns[0]
    return df.filter(F.col(first).isNull() | (F.col(first) != header_token))


def scan_matrix(spark: SparkSession, path: str, matrix: str = "a") -> DataFrame:
    """``row, col, value`` text cells under ``path`` as valid (line_id, matrix, i, j, v) rows."""
    from tarn.operators.matrix import matrix_cells

    file = F.input_file_name()
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.xxhash64(file, F.monotonically_increasing_id()).alias("line_id"),
        F.lit(matrix).alias("matrix"),
        F.col("value").alias("line"),
    )
    return matrix_cells(raw)
