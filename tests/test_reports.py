"""Reports on links and observation records, against plain Python over the same inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tarn.operators import observations as ob
from tarn.plans import link_ranking as lr
from tarn.plans import link_reports as reports
from tarn.plans import observation_models as om
from tarn.plans import observation_reports as obr
from tarn.plans import observation_sql as sql
from tests.compare import assert_same_rows, data_dir, duck_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def links(request, spark):
    folder = data_dir(request.param)
    edges = [(r["src"], r["dst"]) for r in lr.link_edges(spark, folder).collect()]
    vertices = {r["vertex"]: r for r in lr.graph_vertices(spark, folder).collect()}
    return folder, edges, vertices


def test_click_depth_is_a_breadth_first_search(spark, links):
    folder, edges, vertices = links
    out = defaultdict(list)
    for src, dst in edges:
        out[src].append(dst)
    start = min(vertices, key=lambda v: (-vertices[v]["out_degree"], v.encode()))
    depth, queue = {start: 0}, [start]
    for page in queue:
        for target in out[page]:
            if target not in depth:
                depth[target] = depth[page] + 1
                queue.append(target)
    got = {r["vertex"]: r["depth"] for r in reports.click_depth(spark, folder).collect()}
    assert got == {v: depth.get(v) for v in vertices}


def test_related_pages_are_those_linked_together(spark, links):
    folder, edges, vertices = links
    out, common = defaultdict(set), Counter()
    for src, dst in edges:
        out[src].add(dst)
    for targets in out.values():
        common.update((a, b) for a in targets for b in targets if a != b)
    best = defaultdict(list)
    for (a, b), n in common.items():
        if n >= 2:
            score = n / math.sqrt(vertices[a]["in_degree"] * vertices[b]["in_degree"])
            best[a].append((-round(score, 9), b.encode(), b, n))
    expected = {(a, i + 1): row[2:] for a, rows in best.items() for i, row in enumerate(sorted(rows)[:10])}
    got = {(r["vertex"], r["pos"]): (r["related"], r["common"]) for r in reports.related_pages(spark, folder).collect()}
    assert got == expected


def test_pages_with_enough_links_are_numbered_by_name(spark):
    names = ["b", "\u00e9", "a", "Z", "\U0001f600", "\uffee", "rare"]
    vertices = spark.createDataFrame(list(enumerate(names)), "vid long, vertex string").repartition(5)
    links = [(src, dst) for dst in range(6) for src in range(100, 102 + dst)] + [(100, 6)]
    pages = reports.numbered_pages(spark.createDataFrame(links, "src long, dst long"), vertices, 2)
    rows = sorted(pages.collect(), key=lambda r: r["id"])
    assert [r["vertex"] for r in rows] == sorted(names[:6], key=str.encode)
    assert len({r["id"] for r in rows}) == 6
    assert all(r["links"] == 2 + r["vid"] for r in rows)


def test_tied_related_pages_stand_in_the_order_of_their_names(spark, tmp_path):
    html = '<html><div id="bodyContent">{}</div></html>'
    link = '<a href="./{}.html">x</a>'
    lists = [["b", "\u00e9", "Z", "once"], ["Z", "\u00e9", "b", "b"], ["once more"], []]
    # Made-up pages; the first comes twice and the last is cut off.
    lines = [f"p{n}:" + html.format("".join(map(link.format, names))) for n, names in enumerate(lists)]
    lines += [lines[0], "cut:" + html.format(link.format("b"))[:-9]]
    table = spark.createDataFrame([(n, "f", line) for n, line in enumerate(lines)], "line_id long, file string, line string")
    table.write.parquet(f"{tmp_path}/dump_lines.parquet")
    found = sorted(map(tuple, reports.related_pages(spark, str(tmp_path), k=1).collect()))
    assert found == [("Z", 1, "b", 2, 1.0), ("b", 1, "Z", 2, 1.0), ("\u00e9", 1, "Z", 2, 1.0)]
    every = {(r["vertex"], r["related"]): r["common"] for r in reports.related_pages(spark, str(tmp_path), least=1).collect()}
    assert every["once", "Z"] == every["Z", "once"] == 1 and len(every) == 12


def test_rank_names_agree_with_the_ranking_and_the_dictionary(spark):
    folder = data_dir("sf0.001")
    rows = sorted(reports.rank_names(spark, folder).collect(), key=lambda r: r["pos"])
    top = sorted(lr.top_pages(spark, folder).collect(), key=lambda r: r["pos"])
    ids = {r["vertex"]: r["vid"] for r in lr.vertex_dictionary(spark, folder).collect()}
    assert [(r["pos"], r["vertex"]) for r in rows] == [(r["pos"], r["vertex"]) for r in top]
    assert all(r["vid"] == ids[r["vertex"]] for r in rows)
    assert all(abs(a["rank"] - b["rank"]) < 1e-9 for a, b in zip(rows, top))


def value(text: str) -> float | None:
    try:
        return 1.0 if text == "X" else float(text)
    except ValueError:
        return None


def records(spark, folder: str, table: str = "checklists") -> list[list[str]]:
    return [r["fields"] for r in om.observation_rows(spark, folder, table).collect()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_monthly_sightings(spark, name):
    folder = data_dir(name)
    cells = defaultdict(list)
    for fields in records(spark, folder):
        if value(fields[5]) in range(1, 13):
            for position in range(20, 954):
                cells[position, int(value(fields[5]))].append(fields[position - 1])
    got = {(r["position"], r["month"]): r for r in obr.monthly_sightings(spark, folder).collect()}
    assert got.keys() == cells.keys()
    for key, texts in cells.items():
        known = [value(t) for t in texts if value(t) is not None]
        counts = [value(t) for t in texts if t != "X" and (value(t) or 0) > 0]
        row = got[key]
        assert (row["records"], row["seen"]) == (len(known), sum(v > 0 for v in known))
        assert row["share"] == (row["seen"] / len(known) if known else None)
        assert row["mean_count"] == (pytest.approx(sum(counts) / len(counts)) if counts else None)


def test_distribution_gaps_of_a_worked_column(spark, tmp_path):
    def table(texts):
        rows = [(str(i), ["?"] * 19 + [t] + ["?"] * (ob.FIELDS - 20)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "id string, fields array<string>")

    got = obr.distribution_gaps(table("0012"), table("0222"), str(tmp_path / "gaps")).collect()
    assert len(got) == len(ob.positions_with("numeric", "categorical"))
    row = {r["position"]: r for r in got}[20]
    assert tuple(row) == (20, 4, 4, 0.75, 1.5, 0.5)
    assert {tuple(r)[1:] for r in got if r["position"] != 20} == {(0, 0, None, None, None)}


def test_column_drift(spark):
    folder = data_dir("sf0.001")
    old, new = (list(zip(*records(spark, folder, t))) for t in ("checklists", "checklists_new"))
    for row in obr.column_drift(spark, folder).collect():
        a, b = ([v for v in map(value, side[row["position"] - 1]) if v is not None] for side in (old, new))
        assert (row["known_old"], row["known_new"]) == (len(a), len(b))
        gaps = [abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b}] if a and b else []
        assert row["distance"] == (pytest.approx(max(gaps)) if gaps else None)


def test_fill_new_records(spark):
    folder = data_dir("sf0.001")
    fills = {r["position"]: r["mean"] for r in om.column_means(spark, folder).collect()}
    fills |= {r["position"]: r["mode"] for r in om.column_modes(spark, folder).collect()}
    expected = {}
    for fields in records(spark, folder, "checklists_new"):
        for position, fill in fills.items():
            text = fields[position - 1]
            found = fill if text == "?" else value(text)
            if found:
                expected[fields[0], position] = (found, text == "?")
    got = {(r["id"], r["position"]): (r["value"], r["filled"]) for r in obr.fill_new_records(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][1] == v[1] and math.isclose(got[k][0], v[0], rel_tol=1e-9) for k, v in expected.items())


def test_narrow_queries_shuffle_only_their_fields(spark):
    plan = om.label_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    exchanged = plan.split("Exchange")[1]
    assert "map(" in exchanged and "min_by(fields" in exchanged


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_species_pairs(spark, name):
    columns, want = duck_rows(sql.SPECIES_PAIRS_SQL, data_dir(name))
    rows = obr.species_pairs(spark, data_dir(name)).select(*columns).collect()
    assert rows
    assert_same_rows(rows, want)
