"""Reports on the link graph of a page dump: how far pages lie apart, which belong together, what others call them,
which links malformed pages hold, and named top ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarn.operators import matrix_rank as mr
from tarn.operators import ranking as rk
from tarn.operators.anchors import CONTAINER
from tarn.operators.graph import build_graph
from tarn.operators.matrix import inner_terms
from tarn.operators.pages import anchor_texts, page_records
from tarn.plans.link_ranking import TOP, stored_matrix_ranks
from tarn.session import run_path
from tarn.sources.tables import read_table


def _rank_graph(spark: SparkSession, data_dir: str, folder: str) -> rk.RankGraph:
    return rk.prepare_rank_graph(build_graph(read_table(spark, data_dir, "dump_lines")), folder, dangling_shares=False)


def click_depth(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """(vertex, depth): fewest clicks from ``start`` to each page, null for pages that readers cannot reach.

    By default readers start at the page with the most out-links, ties to the smaller name.  An unknown start reaches
    nothing.  Each level of the search is written to the shared folder before the next one, so the work of a lost
    executor is at most one level.
    """
    folder = run_path(spark, "click_depth")
    graph = _rank_graph(spark, data_dir, folder)
    first = graph.vertices.orderBy(F.desc("out_degree"), "vertex")
    if start is not None:
        first = graph.vertices.where(F.col("vertex") == start)
    level, depth = first.select("vid").limit(1), 0
    levels = folder + "/levels"
    while True:
        path = f"{levels}/depth={depth}"
        level.write.parquet(path)
        frontier = spark.read.schema("vid bigint").parquet(path)
        reached = spark.read.schema("vid bigint, depth int").parquet(levels)
        if frontier.isEmpty():
            break
        targets = graph.edges.join(frontier, graph.edges["src"] == frontier["vid"]).select(F.col("dst").alias("vid"))
        level, depth = targets.distinct().join(reached, "vid", "left_anti"), depth + 1
    graph.release()
    vertices = spark.read.parquet(folder + "/vertices").select("vid", "vertex")
    return vertices.join(reached, "vid", "left").select("vertex", "depth")


def numbered_pages(edges: DataFrame, vertices: DataFrame, least: int) -> DataFrame:
    """(vid, vertex, links, id): pages with at least ``least`` in-links, with small ids in the order of their names.

    Pairs of such ids take fewer bytes in a shuffle than pairs of hashes or names, and they settle ties as names do.
    """
    degrees = edges.groupBy(F.col("dst").alias("vid")).agg(F.count("*").alias("links")).where(F.col("links") >= least)
    named = vertices.select("vid", "vertex").join(degrees, "vid").orderBy("vertex")
    return named.withColumn("id", F.monotonically_increasing_id())


def related_pages(spark: SparkSession, data_dir: str, k: int = 10, least: int = 2) -> DataFrame:
    """For every page the ``k`` pages most often linked together with it: (vertex, pos, related, common, score).

    ``common`` counts the pages that link to both, at least ``least``; the score divides it by the geometric mean of
    the two in-degrees.  Pairs come from each page's own out-links, those of a very long page in several tasks, and are
    counted before the shuffle, so pages that everyone links to form no hot group.  Pages with under ``least`` in-links
    are left out beforehand, and the others go by short ids until the end.
    """
    folder = run_path(spark, "related_pages")
    _rank_graph(spark, data_dir, folder).release()  # only its stored tables are used
    edges, vertices = (spark.read.parquet(f"{folder}/{name}") for name in ("edges", "vertices"))
    numbered_pages(edges, vertices, least).write.parquet(folder + "/pages")
    pages = spark.read.parquet(folder + "/pages")

    ends = edges.join(pages.select(F.col("vid").alias("dst"), "id"), "dst").select(F.col("src").alias("m"), "id")
    # A fixed number of partitions, as few links can make many pairs.
    ends = ends.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "m").sortWithinPartitions("m").persist()
    terms = inner_terms(ends.withColumnRenamed("id", "i"), ends.withColumnRenamed("id", "k"))
    pairs = terms.where("i < k").groupBy(F.col("i").alias("a"), F.col("k").alias("b")).agg(F.count("*").alias("common"))
    pairs.where(F.col("common") >= least).write.parquet(folder + "/pairs")
    ends.unpersist()

    pairs = spark.read.parquet(folder + "/pairs")
    for end in ("a", "b"):
        pairs = pairs.join(pages.select(F.col("id").alias(end), F.col("links").alias(end + "_links")), end)
    both = F.array(
        F.struct(F.col("a").alias("page"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("page"), F.col("a").alias("other")),
    )
    score = F.col("common") / F.sqrt(F.col("a_links").cast("double") * F.col("b_links"))
    scored = pairs.select("common", score.alias("score"), F.inline(both))
    best = Window.partitionBy("page").orderBy(F.desc(F.round("score", 9)), "other")
    ranked = scored.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k)
    for end, name in (("page", "vertex"), ("other", "related")):
        ranked = ranked.join(pages.select(F.col("id").alias(end), F.col("vertex").alias(name)), end)
    return ranked.select("vertex", "pos", "related", "common", "score")


def rank_names(spark: SparkSession, data_dir: str, k: int = TOP) -> DataFrame:
    """(pos, vid, vertex, rank): the ``k`` highest ranks of the matrix form with the names of their numeric ids."""
    ranks, dictionary = stored_matrix_ranks(spark, read_table(spark, data_dir, "dump_lines"), run_path(spark, "rank_names"))
    top = mr.name_top(ranks, dictionary, k)
    return dictionary.join(F.broadcast(top), "vertex").select("pos", "vid", "vertex", "rank")


def recovered_links(spark: SparkSession, data_dir: str, container: str = CONTAINER) -> DataFrame:
    """(src, dst, strict): links of all pages; ``strict`` tells those that also a strict parse finds.

    Malformed pages are read as ordinary HTML.  A page with several records may have a link both ways.
    """
    scanned = build_graph(read_table(spark, data_dir, "dump_lines"), strict=False, container=container).scanned
    links = scanned.select(F.col("page").alias("src"), F.explode("targets").alias("dst"), "ok")
    return links.groupBy("src", "dst").agg(F.max("ok").alias("strict"))


def page_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vertex, alias, pages, share): the texts under which other pages link to each page.

    ``pages`` counts the linking pages that use the text, and ``share`` is their part of all pages that link there.
    Pages are counted before the shuffle, so a page that everyone links to forms no hot group.
    """
    folder = run_path(spark, "page_aliases")
    anchor_texts(page_records(read_table(spark, data_dir, "dump_lines"))).write.parquet(folder + "/anchors")
    anchors = spark.read.parquet(folder + "/anchors")
    linking = anchors.select("src", "dst").distinct().groupBy("dst").agg(F.count("*").alias("links"))
    aliases = anchors.where("text != ''").groupBy("dst", "text").agg(F.count("*").alias("pages"))
    return aliases.join(linking, "dst").select(
        F.col("dst").alias("vertex"), F.col("text").alias("alias"), "pages", (F.col("pages") / F.col("links")).alias("share")
    )
