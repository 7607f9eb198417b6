"""PageRank formulas on the six-vertex worked example, and laws on the test dumps."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn.operators import graph as g
from tarn.operators import ranking as rk
from tarn.plans import link_ranking as lr
from tarn.session import run_path
from tarn.sources.store import load_graph_table
from tests.compare import data_dir

EXPECTED = {
    "A": {"a": 0.301103737, "b": 0.178135940, "c": 0.295814635, "d": 0.049862794, "e": 0.125220099, "f": 0.049862794},
    "B": {"a": 0.325869829, "b": 0.192434579, "c": 0.320002047, "d": 0.053897848, "e": 0.053897848, "f": 0.053897848},
    "C": {"a": 0.344449934, "b": 0.203379167, "c": 0.338230404, "d": 0.056970247, "e": 0.143395747, "f": 0.056970247},
}


def page(name, targets):
    links = "".join(f'<a href="./{t}.html">x</a>' for t in targets)
    return f'{name}:<html><body><div id="bodyContent">{links}</div></body></html>'


@pytest.fixture(scope="module")
def six(spark):
    lines = [page("a", ["b", "c"]), page("b", ["c", "e"]), page("c", ["a"]), page("d", ["c"]), page("f", [])]
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "line_id long, file string, line string")
    return rk.prepare_rank_graph(g.build_graph(df))


@pytest.mark.parametrize("formula", ["A", "B", "C"])
def test_worked_example(six, formula):
    run = rk.run_pagerank(six, formula=formula)
    got = {r["vertex"]: r["rank"] for r in run.ranks.collect()}
    assert set(got) == set(EXPECTED[formula])
    for v, want in EXPECTED[formula].items():
        assert abs(got[v] - want) < 1e-9, (v, got[v], want)
    total = sum(got.values())
    if formula == "C":
        assert abs(total - 1.143395747) < 1e-9
    else:
        assert abs(total - 1.0) < 1e-12


def test_entropy_and_audit(six):
    run = rk.run_pagerank(six, formula="A")
    ent = {r["iteration"]: r["entropy"] for r in rk.entropy_report(run).collect()}
    assert abs(ent[0] - math.log2(6)) < 1e-12
    assert abs(ent[1] - 2.356644809) < 1e-9
    assert abs(ent[10] - 2.291343289) < 1e-9
    audit = rk.audit_report(run).orderBy("iteration").collect()
    assert [r["iteration"] for r in audit] == list(range(1, 11))
    for r in audit:
        assert abs(r["total"] - 1.0) < 1e-12
        assert abs(r["teleport"] - 0.15) < 1e-12
        # Rank entering a round is either passed along links or held by dangling vertices.
        assert abs(r["inflow"] + r["dangling"] + _into_dangling(run, r["iteration"]) - 1.0) < 1e-12


def _into_dangling(run, t):
    return run.rounds[t - 1].into_dangling


def test_drain_dangling_share_the_minimum(six):
    ranks = {r["vertex"]: r["rank"] for r in rk.run_pagerank(six, formula="B").ranks.collect()}
    dangling = [ranks[v] for v in ("e", "f")]
    assert abs(dangling[0] - dangling[1]) < 1e-15
    assert min(ranks.values()) == pytest.approx(dangling[0], abs=1e-15)


def test_top_k_keeps_ties(six):
    run = rk.run_pagerank(six, formula="A")
    top = rk.top_k(run.ranks, 6).collect()
    assert [r["vertex"] for r in top] == ["a", "c", "b", "e", "d", "f"]
    assert [r["pos"] for r in top] == list(range(1, 7))
    top5 = rk.top_k(run.ranks, 5).collect()
    assert [r["vertex"] for r in top5][-1] == "d"


def exact_fixed_point():
    """Formula A's fixed point on the worked example, solved as a linear system."""
    names = ["a", "b", "c", "d", "e", "f"]
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("b", "e"), ("c", "a"), ("d", "c")]
    n = len(names)
    ix = {v: i for i, v in enumerate(names)}
    out = {v: [d for s, d in edges if s == v] for v in names}
    m = np.zeros((n, n))
    for s, targets in out.items():
        for d in targets:
            m[ix[d], ix[s]] += 1.0 / len(targets)
        if not targets:
            m[:, ix[s]] += 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    return dict(zip(names, r))


def test_converged_is_near_fixed_point(six):
    run = rk.run_pagerank(six, formula="A", tolerance=1e-7)
    got = {r["vertex"]: r["rank"] for r in run.ranks.collect()}
    exact = exact_fixed_point()
    assert sum(abs(got[v] - exact[v]) for v in exact) <= 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert run.rounds[-1].iteration > 10


def test_dump_laws_and_matrix_form(spark):
    folder = data_dir("sf0.01")
    ranks = {r["vertex"]: r["rank"] for r in lr.pagerank(spark, folder).collect()}
    n = len(ranks)
    assert n == lr.graph_vertices(spark, folder).count()
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    assert min(ranks.values()) >= 0.15 / n - 1e-15
    matrix = {r["vertex"]: r["rank"] for r in lr.pagerank_matrix(spark, folder).collect()}
    assert max(abs(matrix[v] - ranks[v]) for v in ranks) < 1e-12
    top = lr.top_pages(spark, folder).collect()
    assert len(top) == min(100, n)
    assert all(top[i]["rank"] >= top[i + 1]["rank"] - 1e-9 for i in range(len(top) - 1))
    expected = sorted(ranks.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:100]
    assert [r["vertex"] for r in top] == [v for v, _ in expected]
    top_m = lr.top_pages_matrix(spark, folder).collect()
    assert [r["vertex"] for r in top_m] == [r["vertex"] for r in top]


def test_drain_sums_to_one_on_dump(spark):
    folder = data_dir("sf0.001")
    ranks = lr.pagerank_drain(spark, folder)
    assert abs(ranks.agg(F.sum("rank")).first()[0] - 1.0) < 1e-9
    dangling = lr.dangling_vertices(spark, folder).select("vertex")
    values = ranks.join(dangling, "vertex").select(F.round("rank", 12)).distinct().count()
    assert values <= 1


def test_inflow_law(spark):
    folder = data_dir("sf0.001")
    inflow = lr.rank_inflow(spark, folder)
    n = inflow.count()
    d = lr.dangling_vertices(spark, folder).count()
    assert abs(inflow.agg(F.sum("inflow")).first()[0] - (n - d) / n) < 1e-12
    added = lr.vector_add(spark, folder)
    assert abs(added.agg(F.sum("value")).first()[0] - (0.85 * (n - d) / n + 0.15)) < 1e-12


def numpy_ranks(vertices, pages, edges, formula, rounds=10, d=0.85):
    """The three update formulas in plain NumPy, for comparison."""
    names = sorted(vertices)
    ix = {v: i for i, v in enumerate(names)}
    size = len(names)
    outdeg = np.zeros(size)
    for s, _ in edges:
        outdeg[ix[s]] += 1
    dangling = outdeg == 0
    n = len(pages) if formula == "C" else size
    r = np.array([1.0 / n if (formula != "C" or v in pages) else 0.0 for v in names])
    src = np.array([ix[s] for s, _ in edges], dtype=int)
    dst = np.array([ix[t] for _, t in edges], dtype=int)
    for _ in range(rounds):
        inflow = np.zeros(size)
        np.add.at(inflow, dst, r[src] / outdeg[src])
        if formula == "A":
            m = r[dangling].sum()
            own = inflow
        elif formula == "B":
            m = r[dangling].sum() + inflow[dangling].sum()
            own = np.where(dangling, 0.0, inflow)
        else:
            m = 1.0 - inflow[~dangling].sum()
            own = inflow
        r = (1 - d) / n + d * (own + m / n)
    return dict(zip(names, r))


@pytest.mark.parametrize("formula,query", [("A", lr.pagerank), ("B", lr.pagerank_drain), ("C", lr.pagerank_crawled)])
def test_dump_ranks_match_numpy(spark, formula, query):
    from tests.test_links import brute_force_graph

    folder = data_dir("odd")
    lines = [r["line"] for r in spark.read.parquet(folder + "/dump_lines.parquet").collect()]
    _, pages, edges, vertices, _, _ = brute_force_graph(lines)
    want = numpy_ranks(vertices, pages, edges, formula)
    got = {r["vertex"]: r["rank"] for r in query(spark, folder).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) for v in want) < 1e-12


def test_converged_matches_exact_fixed_point_on_dump(spark):
    from tests.test_links import brute_force_graph

    folder = data_dir("odd")
    lines = [r["line"] for r in spark.read.parquet(folder + "/dump_lines.parquet").collect()]
    _, _, edges, vertices, out_deg, _ = brute_force_graph(lines)
    names = sorted(vertices)
    ix = {v: i for i, v in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, t in edges:
        m[ix[t], ix[s]] += 1.0 / out_deg[s]
    for v in names:
        if out_deg[v] == 0:
            m[:, ix[v]] += 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    rows = lr.pagerank_converged(spark, folder).collect()
    got = {r["vertex"]: r["rank"] for r in rows}
    assert sum(abs(got[v] - exact[ix[v]]) for v in names) <= 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert len({r["rounds"] for r in rows}) == 1


def test_stored_graph_of_the_matrix_job_has_all_tables(spark):
    folder, out = data_dir("sf0.001"), run_path(spark, "matrix_job_test")
    lr.stored_matrix_ranks(spark, lr._lines(spark, folder), out, iterations=1)
    queries = {"out_links": lr.out_links, "in_links": lr.in_links, "dictionary": lr.vertex_dictionary}
    for name, query in queries.items():
        want = sorted(map(tuple, query(spark, folder).collect()))
        assert sorted(map(tuple, load_graph_table(spark, out + "/graph", name).collect())) == want
    ranks = load_graph_table(spark, out + "/graph", "ranks").collect()
    vertices = {r["vertex"] for r in lr.graph_vertices(spark, folder).collect()}
    assert {r["vertex"] for r in ranks} == vertices and {r["rank"] for r in ranks} == {1 / len(vertices)}


def test_chunks_of_a_hub_join_to_its_in_links(spark):
    edges = spark.createDataFrame([(f"p{k}", "hub") for k in range(500)] + [("p1", "q"), ("hub", "q")], "src string, dst string")
    chunks = g.in_link_chunks(edges, size=50)
    sizes = {(r["vertex"], r["chunk"]): len(r["sources"]) for r in chunks.collect()}
    assert len(sizes) == 11 and max(sizes.values()) < 100 and sizes["q", 0] == 2
    assert sorted(map(tuple, g.joined_chunks(chunks).collect())) == sorted(map(tuple, g.in_links(edges).collect()))


def test_rank_vector_is_not_broadcast(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "src bigint, dst bigint")
    shares = spark.createDataFrame([(1, 0.25), (2, 0.5)], "src bigint, share double")
    inflow = rk.inflow_by_target(edges, shares)
    assert sorted(map(tuple, inflow.collect())) == [(2, 0.25), (3, 0.75)]
    assert "Broadcast" not in inflow._jdf.queryExecution().executedPlan().toString()
