"""PageRank over a link graph, with three update formulas.

Let d be the damping factor, ``in(v)`` the rank a vertex receives over its
in-links (each source sends rank / out-degree along every out-link) and D the
dangling vertices (no out-links).  Each update is

    r'(v) = (1 - d) / N + d * (own(v) + m / N)

formula  N                  start                  m                         own(v)
A        all vertices       1/N                    sum of r over D           in(v)
B        all vertices       1/N                    sum of r + in over D      0 on D, else in(v)
C        page records only  1/N on pages, else 0   1 - sum of in outside D   in(v)

How it runs: vertices get 64-bit ids and the loop only moves (id, double)
pairs.  Edges are hash-partitioned by source and cached; every round shuffles
the rank vector once to meet them, sums the shares per target with a map-side
partial aggregate (so hub targets never pile up in one task), and joins the
sums to the cached vertex table, which is partitioned by id.  Each round is
written as a table under the shared work folder, which cuts the lineage (a
lost executor costs at most one round); the scalars the next round needs
(dangling mass and report totals) are one aggregate over that stored table.

The share of each vertex's out-links that lead to dangling vertices, f(u), is
computed once; it turns the inflow into D (needed by B) and the inflow outside
D (needed by C and the audit) into plain sums over the entering rank vector.
Graphs prepared for formula A alone leave it out.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.hashing import name_id
from tarn.operators.graph import LinkGraph, graph_vertices, with_vertex_ids
from tarn.session import remove_path, run_path
from tarn.sources.store import store_parse

FORMULAS = ("A", "B", "C")
# Columns of a stored round; reading with the schema skips inferring it from a footer.
ROUND_SCHEMA = "vid bigint, rank double, share double, dangling boolean, f double"


@dataclass
class RankRound:
    """Totals of the rank vector after ``iteration`` updates."""

    iteration: int
    total: float
    dangling_rank: float  # sum of r over D
    into_dangling: float  # sum over u outside D of r(u) f(u): what the next round sends into D
    into_linked: float  # sum over u outside D of r(u) (1 - f(u)): what it sends outside D
    entropy: float  # -sum r log2 r
    shared: float | None = None  # m used to produce this vector
    inflow: float | None = None  # inflow outside D that produced this vector
    delta: float | None = None  # L1 distance to the previous vector


@dataclass
class RankRun:
    """Result of a rank run: named ranks and per-round totals."""

    ranks: DataFrame  # vertex, vid, rank
    rounds: list[RankRound] = field(default_factory=list)
    vertices: int = 0
    records: int = 0
    formula: str = "A"
    damping: float = 0.85


@dataclass
class RankGraph:
    """Cached loop inputs: vertex table keyed by id and edges keyed by source id."""

    vertices: DataFrame  # vid, vertex, has_record, out_degree, dangling, f
    edges: DataFrame  # src, dst (ids)
    folder: str
    dangling_shares: bool = True  # whether f is known

    def release(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_rank_graph(graph: LinkGraph, folder: str | None = None, dangling_shares: bool = True) -> RankGraph:
    """Parse once, number the vertices, attach degrees and dangling shares, write and cache both tables.

    Formulas B and C and the audit need the dangling shares; without them one join over all edges is saved.
    Call ``release`` on the result after its last use.
    """
    spark = graph.spark
    folder = folder or run_path(spark, "rank")
    graph = store_parse(graph, folder)
    vtab = with_vertex_ids(graph_vertices(graph.scanned, graph.edges))
    # Ids are a function of the name, so edges take their ids by hashing both
    # ends, with no join against the dictionary; writing the vertex table below
    # evaluates the collision check, so a collision fails the job before any
    # round runs.
    edge_ids = graph.edges.select(name_id("src").alias("src"), name_id("dst").alias("dst"))
    edge_ids.write.mode("overwrite").parquet(folder + "/edges")
    e = spark.read.parquet(folder + "/edges")
    if dangling_shares:
        dangling = vtab.filter(F.col("out_degree") == 0).select(F.col("vid").alias("dst"), F.lit(1.0).alias("d"))
        to_dangling = (
            e.join(dangling, "dst", "left")
            .groupBy(F.col("src").alias("vid"))
            .agg(F.avg(F.coalesce("d", F.lit(0.0))).alias("f"))
        )
        vtab = vtab.join(to_dangling, "vid", "left")
    else:
        vtab = vtab.withColumn("f", F.lit(0.0))
    v = vtab.select(
        "vid",
        "vertex",
        "has_record",
        "out_degree",
        (F.col("out_degree") == 0).alias("dangling"),
        F.coalesce("f", F.lit(0.0)).alias("f"),
    )
    v.write.mode("overwrite").parquet(folder + "/vertices")
    p = _partitions(spark)
    # Cached hash-partitioned and sorted by key, so the per-round joins reuse
    # both the partitioning and the order instead of re-shuffling or re-sorting.
    vc = (
        spark.read.parquet(folder + "/vertices")
        .repartition(p, "vid")
        .sortWithinPartitions("vid")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ec = (
        spark.read.parquet(folder + "/edges")
        .repartition(p, "src")
        .sortWithinPartitions("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return RankGraph(vertices=vc, edges=ec, folder=folder, dangling_shares=dangling_shares)


def _stats_exprs():
    r = F.col("rank")
    linked = ~F.col("dangling")
    return [
        F.sum(r).alias("total"),
        F.sum(F.when(F.col("dangling"), r).otherwise(0.0)).alias("dangling_rank"),
        F.sum(F.when(linked, r * F.col("f")).otherwise(0.0)).alias("into_dangling"),
        F.sum(F.when(linked, r * (F.lit(1.0) - F.col("f"))).otherwise(0.0)).alias("into_linked"),
        F.sum(F.when(r > 0, -r * F.log2(r)).otherwise(0.0)).alias("entropy"),
    ]


def _round_from(row: dict, iteration: int, **extra) -> RankRound:
    return RankRound(
        iteration=iteration,
        total=float(row["total"] or 0.0),
        dangling_rank=float(row["dangling_rank"] or 0.0),
        into_dangling=float(row["into_dangling"] or 0.0),
        into_linked=float(row["into_linked"] or 0.0),
        entropy=float(row["entropy"] or 0.0),
        **extra,
    )


def shared_mass(formula: str, prev: RankRound) -> float:
    """The m of the next update, from totals of the entering vector."""
    if formula == "A":
        return prev.dangling_rank
    if formula == "B":
        return prev.dangling_rank + prev.into_dangling
    return 1.0 - prev.into_linked


def inflow_by_target(edges: DataFrame, shares: DataFrame) -> DataFrame:
    """(vid, inflow): what each target receives when every source sends its share along every out-link.

    A merge join meets the sorted, cached edges where they lie; a broadcast would send the rank vector through the
    Spark driver in every round.
    """
    met = edges.join(shares.hint("merge"), "src")
    return met.groupBy(F.col("dst").alias("vid")).agg(F.sum("share").alias("inflow"))


def run_pagerank(
    graph: LinkGraph | RankGraph,
    formula: str = "A",
    damping: float = 0.85,
    iterations: int = 10,
    tolerance: float | None = None,
    max_iterations: int = 1000,
) -> RankRun:
    """Apply ``iterations`` updates, or with ``tolerance`` iterate until the L1 error bound is met.

    With a tolerance the loop stops once d/(1-d) times the L1 change of the
    last update is at most the tolerance, which bounds the L1 distance to the
    fixed point (formula A is a d-contraction in L1).  Raises if that takes more
    than ``max_iterations`` updates.
    """
    if formula not in FORMULAS:
        raise ValueError(f"formula must be one of {FORMULAS}")
    rg = graph if isinstance(graph, RankGraph) else prepare_rank_graph(graph)
    if formula != "A" and not rg.dangling_shares:
        raise ValueError(f"formula {formula} needs a graph prepared with dangling shares")
    spark = rg.vertices.sparkSession
    v = rg.vertices

    # Vertex counts and the totals of the start vector in one pass: with n
    # vertices (or n page records for C) the start rank is 1/n, so the sums
    # over the start vector are the sums of 1 scaled by 1/n.
    one = F.when(F.col("has_record"), F.lit(1.0)).otherwise(F.lit(0.0)) if formula == "C" else F.lit(1.0)
    head = v.select("dangling", "f", "has_record", one.alias("rank")).agg(
        F.count("*").alias("n"), F.count_if("has_record").alias("records"), *_stats_exprs()
    ).first()
    n_all, n_records = int(head["n"]), int(head["records"])
    n = n_records if formula == "C" else n_all
    if n == 0:
        empty = spark.createDataFrame([], "vertex string, vid bigint, rank double")
        return RankRun(ranks=empty, vertices=n_all, records=n_records, formula=formula, damping=damping)
    start_totals = {k: (head[k] or 0.0) / n for k in ("total", "dangling_rank", "into_dangling", "into_linked")}
    start_totals["entropy"] = math.log2(n) * (head["total"] or 0.0) / n
    rounds = [_round_from(start_totals, 0)]

    if formula == "C":
        rank0 = F.when(F.col("has_record"), F.lit(1.0 / n)).otherwise(F.lit(0.0))
    else:
        rank0 = F.lit(1.0 / n)
    start = v.select("vid", "dangling", "f", "out_degree", rank0.alias("rank"))
    current = start.select("vid", "rank", F.when(~F.col("dangling"), F.col("rank") / F.col("out_degree")).alias("share"))

    rounds_folder = f"{rg.folder}/run-{uuid.uuid4().hex[:12]}"
    written: list[str] = []
    t = 0
    limit = max_iterations if tolerance is not None else iterations
    while t < limit:
        t += 1
        prev = rounds[-1]
        m = shared_mass(formula, prev)
        shares = current.filter(F.col("share").isNotNull()).select(F.col("vid").alias("src"), "share")
        joined = v.join(inflow_by_target(rg.edges, shares).hint("merge"), "vid", "left")
        received = F.coalesce(F.col("inflow"), F.lit(0.0))
        own = F.when(F.col("dangling"), F.lit(0.0)).otherwise(received) if formula == "B" else received
        rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (own + F.lit(m / n))
        share = F.when(~F.col("dangling"), rank / F.col("out_degree"))
        cols = ["vid", rank.alias("rank"), share.alias("share"), "dangling", "f"]
        if tolerance is not None:
            before = current.select("vid", F.col("rank").alias("before"))
            joined = joined.join(before.hint("merge"), "vid", "left")
            cols.append(F.abs(rank - F.coalesce(F.col("before"), F.lit(0.0))).alias("change"))
        path = f"{rounds_folder}/round-{t:04d}"
        joined.select(*cols).write.mode("overwrite").parquet(path)
        schema = ROUND_SCHEMA + (", change double" if tolerance is not None else "")
        stored = spark.read.schema(schema).parquet(path)
        metrics = _stats_exprs() + ([F.sum("change").alias("delta")] if tolerance is not None else [])
        got = stored.agg(*metrics).first().asDict()
        rounds.append(
            _round_from(got, t, shared=m, inflow=prev.into_linked if rg.dangling_shares else None, delta=got.get("delta") if tolerance else None)
        )
        current = stored
        written.append(path)
        if len(written) > 2:
            remove_path(spark, written.pop(0))
        if tolerance is not None and rounds[-1].delta is not None:
            if damping / (1.0 - damping) * rounds[-1].delta <= tolerance:
                break
    else:
        if tolerance is not None:
            raise RuntimeError(f"ranks not within {tolerance} of the fixed point after {limit} updates")

    # From the stored table, so the ranks outlive the cached one.
    names = spark.read.parquet(rg.folder + "/vertices").select("vid", "vertex")
    ranks = current.join(names, "vid").select("vertex", "vid", "rank")
    return RankRun(ranks=ranks, rounds=rounds, vertices=n_all, records=n_records, formula=formula, damping=damping)


def entropy_report(run: RankRun) -> DataFrame:
    """(iteration, entropy) for every vector of the run, the start included."""
    spark = run.ranks.sparkSession
    rows = [(r.iteration, r.entropy) for r in run.rounds]
    return spark.createDataFrame(rows, "iteration int, entropy double")


def audit_report(run: RankRun) -> DataFrame:
    """Per update: total rank, teleport and damped parts, inflow outside D, dangling mass.

    The inflow is null when the graph was prepared without dangling shares.
    """
    spark = run.ranks.sparkSession
    teleport = 1.0 - run.damping
    rows = [
        (r.iteration, r.total, teleport, r.total - teleport, r.inflow, r.shared)
        for r in run.rounds
        if r.iteration > 0
    ]
    return spark.createDataFrame(
        rows, "iteration int, total double, teleport double, damped double, inflow double, dangling double"
    )


def top_k(ranks: DataFrame, k: int = 100, name_col: str = "vertex") -> DataFrame:
    """The k highest ranks (rounded to 9 decimals), ties to the smaller name; ``pos`` is 1..k.

    Planned as a per-partition top-k and a merge of k rows per partition.
    """
    key = F.round("rank", 9)
    best = ranks.select(name_col, "rank", key.alias("_key")).orderBy(F.desc("_key"), F.asc(name_col)).limit(k)
    return best.select(
        F.row_number().over(_top_window(name_col)).cast("int").alias("pos"),
        F.col(name_col).alias("vertex"),
        "rank",
    )


def _top_window(name_col: str):
    from pyspark.sql.window import Window

    # A window over the whole input, which here is the k rows left by the
    # limit: numbering them in one task is bounded by k.
    return Window.orderBy(F.desc("_key"), F.asc(name_col))


def rank_inflow(rg: RankGraph) -> DataFrame:
    """Inflow every vertex receives in one scatter-gather step from the uniform start."""
    v = rg.vertices
    n = v.count()
    shares = v.filter(~F.col("dangling")).select(
        F.col("vid").alias("src"), (F.lit(1.0 / max(n, 1)) / F.col("out_degree")).alias("share")
    )
    inflow = inflow_by_target(rg.edges, shares)
    return v.join(inflow, "vid", "left").select("vertex", F.coalesce("inflow", F.lit(0.0)).alias("inflow"))


def vector_add(x: DataFrame, y: DataFrame, a: float = 1.0, b: float = 1.0, key: str = "vertex") -> DataFrame:
    """a*x + b*y over keyed vectors (key, value); a missing entry counts as 0."""
    return (
        x.select(key, (F.lit(a) * F.col("value")).alias("value"))
        .unionByName(y.select(key, (F.lit(b) * F.col("value")).alias("value")))
        .groupBy(key)
        .agg(F.sum("value").alias("value"))
    )
