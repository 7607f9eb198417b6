"""Writers for job outputs.  Every sink overwrites its target and takes any Hadoop URI."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_ranking(top: DataFrame, path: str, style: str = "tab") -> None:
    """One ordered text file of the top list: ``rank<TAB>name`` or ``(rank,name)``.

    The input is a top-k table of k rows, so one output task is bounded.
    """
    rank = F.col("rank").cast("string")
    if style == "tab":
        line = F.concat_ws("\t", rank, F.col("vertex"))
    elif style == "tuple":
        line = F.concat(F.lit("("), rank, F.lit(","), F.col("vertex"), F.lit(")"))
    else:
        raise ValueError("style must be 'tab' or 'tuple'")
    top.coalesce(1).sortWithinPartitions("pos").select(line.alias("value")).write.mode("overwrite").text(path)


def sink_matrix(cells: DataFrame, path: str) -> None:
    """``i, j, v`` lines in numeric (i, j) order, range-partitioned across many files."""
    line = F.concat_ws(", ", F.col("i").cast("string"), F.col("j").cast("string"), F.col("v").cast("string"))
    cells.orderBy("i", "j").select(line.alias("value")).write.mode("overwrite").text(path)


def sink_delimited(df: DataFrame, path: str, sep: str = ",", order_by: list[str] | None = None) -> None:
    """Headerless delimited lines; with ``order_by`` the files are globally ordered."""
    out = df.orderBy(*order_by) if order_by else df
    cols = [F.col(c).cast("string") for c in df.columns]
    out.select(F.concat_ws(sep, *cols).alias("value")).write.mode("overwrite").text(path)


def sink_report(spark: SparkSession, report: dict, path: str) -> None:
    """A small machine-readable report (validation scores, trials, timings) as one JSON file."""
    text = json.dumps(report, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> dict:
    """Read back a report written by ``sink_report``."""
    rows = spark.read.text(path).collect()
    return json.loads(rows[0]["value"])
