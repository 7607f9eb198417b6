"""Link-ranking queries: page dump -> link graph -> PageRank -> top pages."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.hashing import name_id
from tarn.operators import graph as g
from tarn.operators import pages as pg
from tarn.operators import ranking as rk
from tarn.session import run_path
from tarn.sources.sinks import sink_ranking, sink_report
from tarn.sources.tables import read_table

DAMPING = 0.85
ROUNDS = 10
TOP = 100


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def _graph(spark: SparkSession, data_dir: str) -> g.LinkGraph:
    return g.build_graph(_lines(spark, data_dir))


def _stored_graph(spark: SparkSession, data_dir: str, job: str) -> g.LinkGraph:
    """The graph with its parse stored once, for queries that read the records more than once.

    The XML scan is a Python stage, which Spark does not share between two
    branches of one plan, so it is materialised instead of run per branch.
    """
    from tarn.sources.store import store_parse

    return store_parse(_graph(spark, data_dir), run_path(spark, job))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines split into (line_id, page, html)."""
    return pg.page_records(_lines(spark, data_dir))


def page_parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: well-formed XML, has a body container, number of distinct link targets."""
    return pg.parse_status(_graph(spark, data_dir).scanned)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, distinct (src, dst) edges of the dump."""
    return _graph(spark, data_dir).edges


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its record flag and degrees."""
    return _stored_graph(spark, data_dir, "graph_vertices").vertices()


def out_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-links per vertex."""
    graph = _stored_graph(spark, data_dir, "out_links")
    return g.out_links(graph.vertices(), graph.edges)


def in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted in-link sources per linked-to vertex."""
    return g.in_links(_graph(spark, data_dir).edges)


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with no out-links."""
    return g.dangling_vertices(_stored_graph(spark, data_dir, "dangling_vertices").vertices())


def uncrawled_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets with no page record."""
    return g.uncrawled_targets(_stored_graph(spark, data_dir, "uncrawled_targets").vertices())


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of graph sizes."""
    graph = _stored_graph(spark, data_dir, "graph_counts")
    return g.graph_counts(graph.scanned, graph.vertices())


def vertex_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit id per vertex name; fails on a collision."""
    return g.vertex_dictionary(_stored_graph(spark, data_dir, "vertex_dictionary").vertices())


def transition_matrix(spark: SparkSession, data_dir: str, by: str = "src") -> DataFrame:
    """Edges weighted by 1/out-degree of the source."""
    return g.transition_matrix(_stored_graph(spark, data_dir, "transition_matrix").edges, by=by)


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow of every vertex after one scatter-gather step from the uniform start."""
    folder = run_path(spark, "rank_inflow")
    rg = rk.prepare_rank_graph(_graph(spark, data_dir), folder, dangling_shares=False)
    rk.rank_inflow(rg).write.parquet(folder + "/inflow")
    rg.release()
    return spark.read.parquet(folder + "/inflow")


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.85 * inflow + 0.15 * (1/N): the damped inflow added to the base rank."""
    x = rank_inflow(spark, data_dir).select("vertex", F.col("inflow").alias("value"))
    n = x.count()
    y = x.select("vertex", F.lit(1.0 / max(n, 1)).alias("value"))
    return rk.vector_add(x, y, a=DAMPING, b=1.0 - DAMPING)


def _ranks(spark: SparkSession, data_dir: str, formula: str, audit: bool = False, **kw) -> rk.RankRun:
    folder = run_path(spark, f"pagerank_{formula}")
    rg = rk.prepare_rank_graph(_graph(spark, data_dir), folder, dangling_shares=audit or formula != "A")
    run = rk.run_pagerank(rg, formula=formula, damping=DAMPING, **kw)
    rg.release()
    return run


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula A ranks of every vertex after ten updates."""
    return _ranks(spark, data_dir, "A", iterations=ROUNDS).ranks.select("vertex", "rank")


def pagerank_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula B ranks: inflow to dangling pages is shared out at once."""
    return _ranks(spark, data_dir, "B", iterations=ROUNDS).ranks.select("vertex", "rank")


def pagerank_crawled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula C ranks: N counts page records only, no renormalisation."""
    return _ranks(spark, data_dir, "C", iterations=ROUNDS).ranks.select("vertex", "rank")


def pagerank_converged(spark: SparkSession, data_dir: str, tolerance: float = 1e-7) -> DataFrame:
    """Formula A iterated until the L1 distance to the fixed point is provably below ``tolerance``."""
    run = _ranks(spark, data_dir, "A", tolerance=tolerance)
    rounds = run.rounds[-1].iteration
    return run.ranks.select("vertex", "rank", F.lit(rounds).cast("int").alias("rounds"))


def rank_entropy(spark: SparkSession, data_dir: str, formula: str = "A") -> DataFrame:
    """Entropy of the rank vector at the start and after each of ten updates."""
    return rk.entropy_report(_ranks(spark, data_dir, formula, iterations=ROUNDS))


def rank_audit(spark: SparkSession, data_dir: str, formula: str = "A") -> DataFrame:
    """Per-update totals: rank, teleport, damped part, inflow outside D, dangling mass."""
    return rk.audit_report(_ranks(spark, data_dir, formula, audit=True, iterations=ROUNDS))


def rank_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    formula: str = "A",
    k: int = TOP,
    style: str = "tab",
    reports: bool = False,
) -> DataFrame:
    """The whole ranking job over dump lines.

    Builds and stores the graph once, applies ten updates, stores the top-k
    table once, writes it as one ordered text file under ``out_dir/top`` and
    writes a run report with stage times (and, with ``reports``, the per-round
    entropy and audit tables).  The returned table reads the stored top-k.
    """
    times = {}
    t0 = time.perf_counter()
    rg = rk.prepare_rank_graph(g.build_graph(lines), out_dir + "/graph", dangling_shares=reports or formula != "A")
    times["prepare"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    run = rk.run_pagerank(rg, formula=formula, damping=DAMPING, iterations=ROUNDS)
    rg.release()
    times["iterate"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    rk.top_k(run.ranks, k).write.mode("overwrite").parquet(out_dir + "/top_table")
    top = spark.read.parquet(out_dir + "/top_table")
    sink_ranking(top, out_dir + "/top", style=style)
    times["top_k"] = time.perf_counter() - t0
    report = {"formula": formula, "vertices": run.vertices, "records": run.records, "seconds": times}
    if reports:
        rk.entropy_report(run).write.mode("overwrite").json(out_dir + "/entropy")
        rk.audit_report(run).write.mode("overwrite").json(out_dir + "/audit")
    sink_report(spark, report, out_dir + "/report")
    return top


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest formula-A ranks of the dump, written as ``rank<TAB>name`` lines."""
    return rank_job(spark, _lines(spark, data_dir), run_path(spark, "top_pages"), formula="A")


def top_pages_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 under formula B, with per-round entropy and audit reports."""
    return rank_job(spark, _lines(spark, data_dir), run_path(spark, "top_pages_drain"), formula="B", reports=True)


def top_pages_crawled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 under formula C, written as ``(rank,name)`` lines."""
    return rank_job(spark, _lines(spark, data_dir), run_path(spark, "top_pages_crawled"), formula="C", style="tuple")


def store_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump once and store out-links, in-links, dictionary and starting ranks; (name, rows) read back."""
    from tarn.sources.store import load_graph_table, store_graph as write_graph

    folder = run_path(spark, "store_graph")
    write_graph(_graph(spark, data_dir), folder)
    tables = [("out_links", "out_links"), ("in_links", "in_links"), ("dictionary", "dictionary"), ("ranks", "ranks")]
    parts = [load_graph_table(spark, folder, t).select(F.lit(name).alias("name")) for name, t in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("name").agg(F.count("*").alias("rows"))


def stored_matrix_ranks(spark: SparkSession, lines: DataFrame, folder: str, iterations: int = ROUNDS):
    """Store the graph tables once, then run the power iteration on numeric ids."""
    from tarn.operators import matrix_rank as mr
    from tarn.sources.store import load_graph_table, store_graph as write_graph

    write_graph(g.build_graph(lines), folder + "/graph")
    dictionary = load_graph_table(spark, folder + "/graph", "dictionary")
    out = load_graph_table(spark, folder + "/graph", "out_links")
    # The stored dictionary maps each name to name_id(name) and its write
    # checked that no two names share an id, so ids are recomputed from the
    # names here instead of joining the edges to the dictionary twice.
    # Each out-list carries its source's degree, so the transition cells
    # M[dst, src] = 1 / out-degree(src) need no aggregate or join.
    cells = out.filter(F.size("links") > 0).select(
        name_id("vertex").alias("j"),
        F.explode("links").alias("dst"),
        (F.lit(1.0) / F.size("links")).alias("v"),
    ).select(name_id("dst").alias("i"), "j", "v")
    cells.write.mode("overwrite").parquet(folder + "/matrix")
    vertices = out.select(name_id("vertex").alias("vid"), (F.size("links") == 0).alias("dangling"))
    ranks = mr.power_iteration(spark.read.parquet(folder + "/matrix"), vertices, folder + "/rounds", DAMPING, iterations)
    return ranks, dictionary


def pagerank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula A computed as sparse matrix-vector power iteration: (vertex, vid, rank)."""
    ranks, dictionary = stored_matrix_ranks(spark, _lines(spark, data_dir), run_path(spark, "pagerank_matrix"))
    return ranks.join(dictionary, "vid").select("vertex", "vid", "rank")


def top_pages_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 of the matrix-form ranking, ids translated back to names."""
    from tarn.operators import matrix_rank as mr

    folder = run_path(spark, "top_pages_matrix")
    ranks, dictionary = stored_matrix_ranks(spark, _lines(spark, data_dir), folder)
    top = mr.name_top(ranks, dictionary, TOP)
    sink_ranking(top, folder + "/top", style="tab")
    return top


def top_pages_from_dump(spark: SparkSession, dump_path: str, out_dir: str, formula: str = "A") -> DataFrame:
    """The ranking job over a dump folder tree of text files, plain or bz2."""
    from tarn.sources.text import scan_page_dump

    return rank_job(spark, scan_page_dump(spark, dump_path), out_dir, formula=formula)


def dump_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, page records, malformed pages and links found (distinct targets per record, summed).

    A health check of the parse: a file whose pages stop parsing shows up as
    malformed records and a drop in links before it skews the ranking.
    """
    lines = _lines(spark, data_dir)
    files = lines.select("line_id", "file")
    scanned = g.build_graph(lines).scanned.select("line_id", "ok", F.size("targets").alias("links"))
    per_record = scanned.join(files, "line_id").groupBy("file").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("ok")).alias("malformed"),
        F.sum("links").alias("links"),
    )
    per_file = files.groupBy("file").agg(F.count("*").alias("lines"))
    return per_file.join(per_record, "file", "left").select(
        "file",
        "lines",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "malformed", "links")],
    )
