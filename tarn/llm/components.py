"""Connected components of a link table by repeated aggregation, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.session import run_path


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every node with a link: the smallest node that it can reach.

    ``links`` has the columns ``a`` and ``b`` of one type; null ends and links of a node to itself are ignored.
    Each round ties the larger neighbours of every node to its smallest neighbour, then the smaller ones
    (alternating large and small stars); the rounds grow with the logarithm of the longest path.  A hub's
    neighbours only ever meet in a minimum with map-side aggregation.  Every round is a table in the shared
    folder, so a lost executor costs one round at most.  Raises if ``rounds`` do not suffice.
    """
    spark = links.sparkSession
    folder = run_path(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    for k in range(rounds):
        edges.write.parquet(f"{folder}/{k}")
        edges = spark.read.parquet(f"{folder}/{k}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(least.select("a", F.col("least").alias("b"))).distinct()
    raise RuntimeError(f"components not settled after {rounds} rounds")
