"""Stored link graphs: parse a dump once, keep its tables for later ranking runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import graph as g

GRAPH_TABLES = ("out_links", "in_links", "in_link_chunks", "dictionary", "ranks")


def store_parse(graph: g.LinkGraph, folder: str) -> g.LinkGraph:
    """Write the parsed records (without HTML) once and return a graph that reads them back."""
    graph.scanned.write.mode("overwrite").parquet(folder + "/records")
    scanned = graph.spark.read.parquet(folder + "/records")
    return g.LinkGraph(scanned=scanned, edges=g.link_edges(scanned))


def store_graph(graph: g.LinkGraph, folder: str) -> dict[str, str]:
    """Write out-links, in-links, the vertex dictionary and starting ranks (1/N) under ``folder``.

    The dump is parsed once: every table derives from the stored records.  In-links are stored twice: whole, and in
    chunks of bounded length for jobs that should not meet all sources of a hub in one row.
    Returns the path of each table.
    """
    spark = graph.spark
    parsed = store_parse(graph, folder)
    parsed.edges.write.mode("overwrite").parquet(folder + "/edges")
    edges = spark.read.parquet(folder + "/edges")
    vertices = g.graph_vertices(parsed.scanned, edges)
    vertices.write.mode("overwrite").parquet(folder + "/vertices")
    vertices = spark.read.parquet(folder + "/vertices")
    g.out_links(vertices, edges).write.mode("overwrite").parquet(folder + "/out_links")
    g.in_link_chunks(edges).write.mode("overwrite").parquet(folder + "/in_link_chunks")
    chunks = spark.read.parquet(folder + "/in_link_chunks")
    g.joined_chunks(chunks).write.mode("overwrite").parquet(folder + "/in_links")
    g.vertex_dictionary(vertices).write.mode("overwrite").parquet(folder + "/dictionary")
    ranks = vertices.select("vertex", F.lit(1.0 / max(vertices.count(), 1)).alias("rank"))
    ranks.write.mode("overwrite").parquet(folder + "/ranks")
    return {name: f"{folder}/{name}" for name in GRAPH_TABLES}


def load_graph_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, by its name in ``GRAPH_TABLES``."""
    if name not in GRAPH_TABLES:
        raise ValueError(f"unknown graph table {name}")
    return spark.read.parquet(f"{folder}/{name}")
