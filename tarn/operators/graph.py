"""Link-graph operators over (src, dst) edge tables.

A graph is two tables: the parsed page records (one row per dump record,
with its page name) and the distinct edges.  Vertices are the page names
united with the link targets.  Hot targets (hub pages that receive a large
share of all links) only ever meet partial aggregation or a skew-split join,
never a window or a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarn.functions.hashing import name_id
from tarn.operators.anchors import CONTAINER
from tarn.operators.pages import keep_parsed, link_edges, page_records, scan_pages


@dataclass
class LinkGraph:
    """Parsed records and clean edges of one page dump."""

    scanned: DataFrame  # line_id, page, ok, has_body, targets
    edges: DataFrame  # src, dst

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    def vertices(self) -> DataFrame:
        return graph_vertices(self.scanned, self.edges)


def build_graph(
    lines: DataFrame, on_malformed: str = "keep", strict: bool = True, container: str = CONTAINER
) -> LinkGraph:
    """Dump lines to a link graph.

    ``on_malformed="keep"`` keeps a page whose XHTML does not parse as a
    vertex without out-links; ``"drop"`` removes its record altogether.
    Without ``strict`` such a page keeps the links that it holds as ordinary
    HTML.  Links count inside the ``div`` with the id ``container``.
    """
    if on_malformed not in ("keep", "drop"):
        raise ValueError("on_malformed must be 'keep' or 'drop'")
    scanned = scan_pages(page_records(lines), strict, container)
    if on_malformed == "drop":
        scanned = keep_parsed(scanned)
    return LinkGraph(scanned=scanned, edges=link_edges(scanned))


def page_names(scanned: DataFrame) -> DataFrame:
    """Distinct page names of the records."""
    return scanned.select(F.col("page").alias("vertex")).distinct()


def graph_vertices(scanned: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, has_record, out_degree, in_degree) for every page name and link target.

    Both degrees come from one aggregation over the edge ends (each edge adds
    one out-link to its source and one in-link to its target), so the edge
    table is read once and a hub target is a partial aggregate, not a hot task.
    """
    pages = page_names(scanned).withColumn("has_record", F.lit(True))
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("vertex"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("vertex"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("end")
    ).select("end.*")
    degrees = ends.groupBy("vertex").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
    return pages.join(degrees, "vertex", "full").select(
        "vertex",
        F.coalesce("has_record", F.lit(False)).alias("has_record"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )


def out_links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Sorted distinct out-links per vertex; an empty array when there are none.

    Out-lists are bounded by the size of one page, so collecting them is safe.
    """
    lists = edges.groupBy(F.col("src").alias("vertex")).agg(F.sort_array(F.collect_list("dst")).alias("links"))
    return vertices.select("vertex").join(lists, "vertex", "left").select(
        "vertex", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )


def in_links(edges: DataFrame) -> DataFrame:
    """Sorted distinct sources per linked-to vertex (the reversed graph)."""
    return edges.groupBy(F.col("dst").alias("vertex")).agg(F.sort_array(F.collect_list("src")).alias("sources"))


def in_link_chunks(edges: DataFrame, size: int = 10_000) -> DataFrame:
    """(vertex, chunk, sources): the reversed graph with about ``size`` sorted sources a row.

    The sources of a hub are dealt over its chunks by hash, so no task gets all of them.
    """
    hubs = edges.groupBy("dst").agg(F.count("*").alias("n")).where(F.col("n") > size)
    parts = hubs.select("dst", F.ceil(F.col("n") / size).alias("parts"))
    chunk = F.coalesce(F.pmod(F.xxhash64("src"), F.col("parts")), F.lit(0)).cast("int")
    dealt = edges.join(parts, "dst", "left").select(F.col("dst").alias("vertex"), chunk.alias("chunk"), "src")
    return dealt.groupBy("vertex", "chunk").agg(F.sort_array(F.collect_list("src")).alias("sources"))


def joined_chunks(chunks: DataFrame) -> DataFrame:
    """``in_links`` from its chunks."""
    return chunks.groupBy("vertex").agg(F.sort_array(F.flatten(F.collect_list("sources"))).alias("sources"))


def dangling_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices with no out-links."""
    return vertices.filter(F.col("out_degree") == 0).select("vertex", "has_record")


def uncrawled_targets(vertices: DataFrame) -> DataFrame:
    """Link targets without a page record, with their in-degree."""
    return vertices.filter(~F.col("has_record")).select("vertex", "in_degree")


def graph_counts(scanned: DataFrame, vertices: DataFrame) -> DataFrame:
    """One row of graph sizes: records, pages, vertices, edges, dangling, uncrawled, malformed."""
    names = ["records", "pages", "vertices", "edges", "dangling", "uncrawled", "malformed"]
    from_records = scanned.agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("ok")).alias("malformed"),
    )
    from_vertices = vertices.agg(
        F.count_if("has_record").alias("pages"),
        F.count("*").alias("vertices"),
        F.sum("out_degree").alias("edges"),
        F.count_if(F.col("out_degree") == 0).alias("dangling"),
        F.count_if(~F.col("has_record")).alias("uncrawled"),
    )
    both = from_records.unionByName(from_vertices, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def with_vertex_ids(vertices: DataFrame, id_expr=name_id) -> DataFrame:
    """The vertex table with a ``vid`` column: a 64-bit id that depends on the name alone.

    Evaluating the table fails if two distinct names receive the same id; the
    check counts names per id (a group of one unless there is a collision),
    so it needs no join back to the vertex table.
    """
    named = vertices.withColumn("vid", id_expr(F.col("vertex")))
    sharing = F.count("*").over(Window.partitionBy("vid"))
    checked = F.when(sharing > 1, F.raise_error(F.concat(F.lit("vertex id collision on "), F.col("vertex")))).otherwise(
        F.col("vid")
    )
    return named.withColumn("vid", checked.cast("bigint"))


def vertex_dictionary(vertices: DataFrame, id_expr=name_id) -> DataFrame:
    """(vertex, vid) for every distinct vertex name; fails on an id collision."""
    return with_vertex_ids(vertices.select("vertex").distinct(), id_expr).select("vertex", "vid")


def transition_matrix(edges: DataFrame, by: str = "src") -> DataFrame:
    """Edge weights 1/out-degree(src) (``by="src"``) or 1/in-degree(dst) (``by="dst"``).

    The degree is aggregated first and joined back, so a hub target is a
    skewed join key that adaptive execution splits, not a window partition.
    """
    if by not in ("src", "dst"):
        raise ValueError("by must be 'src' or 'dst'")
    degree = edges.groupBy(by).agg(F.count("*").alias("degree"))
    return edges.join(degree, by).select("src", "dst", (F.lit(1.0) / F.col("degree")).alias("weight"))
