"""Page records, link extraction and the graph tables."""

from __future__ import annotations

import urllib.parse
import xml.sax

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tarn.operators import anchors
from tarn.operators import graph as g
from tarn.operators import pages as pg
from tarn.operators.anchors import scan_anchors
from tarn.plans import link_ranking as lr
from tests.compare import data_dir


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "line_id long, file string, line string")


def body(*hrefs, outside=()):
    inner = "".join(f'<a href="{h}">x</a>' for h in hrefs)
    nav = "".join(f'<a href="{h}">n</a>' for h in outside)
    return f'<html><body>{nav}<div id="bodyContent"><div>t</div>{inner}</div></body></html>'


def test_href_targets(spark):
    cases = {
        "../../a/b/Paris.html": "Paris",
        "./Caf%C3%A9.html": "Café",
        "./A+B.html": "A B",
        "./100%.html": "100%",
        "./x~y/Ok.html": "Ok",
        "./User~Bob.html": None,
        "./User%7EBob.html": None,
        "./Paris.html#top": None,
        "http://x.org/Paris.html": None,
        "Paris.html": None,
        "./.html": None,
    }
    page = "Src:" + body(*cases)
    scanned = pg.scan_pages(pg.page_records(lines_df(spark, [page])))
    got = {r["dst"] for r in pg.link_edges(scanned).collect()}
    assert got == {v for v in cases.values() if v}


def test_page_records_edge_cases(spark):
    lines = ["no colon here", ":empty name", "a~b:<html/>", "Talk:Page:<html/>", "Ok:", "Ok:<p>a:b</p>"]
    rows = pg.page_records(lines_df(spark, lines)).orderBy("line_id").collect()
    assert [(r["page"], r["html"]) for r in rows] == [("Talk", "Page:<html/>"), ("Ok", ""), ("Ok", "<p>a:b</p>")]


def test_scan_rules():
    ok, has_body, hrefs = scan_anchors(body("./A.html", outside=["./Nav.html"]))
    assert ok and has_body and hrefs == ["./A.html"]
    assert scan_anchors("")[0] is False
    assert scan_anchors("<html><p>&nbsp;</p></html>")[0] is False
    assert scan_anchors("<html><br></html>")[0] is False
    assert scan_anchors("<html/>trailing")[0] is False
    ok, has_body, hrefs = scan_anchors('<html><DIV ID="x" id="BODYCONTENT"><A href="./B.html"/><a/></DIV><a href="./C.html"/></html>')
    assert ok and has_body and hrefs == ["./B.html"]
    # A link after the nested div closes is still inside the container.
    ok, _, hrefs = scan_anchors('<r><div id="bodyContent"><div><a href="./I.html"/></div><a href="./J.html"/></div><a href="./K.html"/></r>')
    assert hrefs == ["./I.html", "./J.html"]


def test_graph_on_small_dump(spark):
    lines = [
        "a:" + body("./b.html", "./c.html", "./a.html", "./b.html", outside=["./nav.html"]),
        "b:" + body("./c.html"),
        "b:" + body("./d.html"),
        "c:<html><p>&nbsp;</p></html>",
        "e:" + body(),
    ]
    graph = g.build_graph(lines_df(spark, lines))
    edges = {(r["src"], r["dst"]) for r in graph.edges.collect()}
    assert edges == {("a", "b"), ("a", "c"), ("b", "c"), ("b", "d")}
    v = {r["vertex"]: (r["has_record"], r["out_degree"], r["in_degree"]) for r in graph.vertices().collect()}
    assert v == {
        "a": (True, 2, 0),
        "b": (True, 2, 1),
        "c": (True, 0, 2),
        "d": (False, 0, 1),
        "e": (True, 0, 0),
    }
    counts = g.graph_counts(graph.scanned, graph.vertices()).first().asDict()
    assert counts == {"records": 5, "pages": 4, "vertices": 5, "edges": 4, "dangling": 3, "uncrawled": 1, "malformed": 1}
    outl = {r["vertex"]: r["links"] for r in g.out_links(graph.vertices(), graph.edges).collect()}
    assert outl["a"] == ["b", "c"] and outl["e"] == []
    inl = {r["vertex"]: r["sources"] for r in g.in_links(graph.edges).collect()}
    assert inl == {"b": ["a"], "c": ["a", "b"], "d": ["b"]}
    dropped = g.build_graph(lines_df(spark, lines), on_malformed="drop")
    assert "c" in {r["vertex"] for r in dropped.vertices().collect()}
    assert dropped.scanned.filter(~F.col("ok")).count() == 0


class _Anchors(xml.sax.ContentHandler):
    def __init__(self):
        super().__init__()
        self.depth = 0
        self.hrefs = []

    def startElement(self, name, attrs):
        if self.depth == 0:
            if name.lower() == "div" and (attrs.get("id") or "").lower() == "bodycontent":
                self.depth = 1
            return
        self.depth += 1
        if name.lower() == "a" and attrs.get("href") is not None:
            self.hrefs.append(attrs.get("href"))

    def endElement(self, name):
        if self.depth:
            self.depth -= 1


def _decode(h: str) -> str:
    i = 0
    while i < len(h):
        if h[i] == "%":
            if not all(c in "0123456789abcdefABCDEF" for c in h[i + 1 : i + 3]) or len(h[i + 1 : i + 3]) < 2:
                return h
            i += 3
        else:
            i += 1
    return urllib.parse.unquote_plus(h, errors="replace")


def _target(h: str):
    d = _decode(h)
    if not (d.startswith(".") and d.endswith(".html")) or "/" not in d:
        return None
    name = d[d.rfind("/") + 1 : -len(".html")]
    return name if name and "~" not in name else None


def brute_force_edges(lines):
    edges = set()
    for line in lines:
        if ":" not in line:
            continue
        page, html = line.split(":", 1)
        if not page or "~" in page:
            continue
        handler = _Anchors()
        try:
            xml.sax.parseString(html.encode("utf-8"), handler)
        except Exception:
            continue
        for h in handler.hrefs:
            t = _target(h)
            if t and t != page:
                edges.add((page, t))
    return edges


def test_link_edges_match_brute_force(spark):
    folder = data_dir("sf0.01")
    lines = [r["line"] for r in spark.read.parquet(folder + "/dump_lines.parquet").collect()]
    got = {(r["src"], r["dst"]) for r in lr.link_edges(spark, folder).collect()}
    assert got == brute_force_edges(lines)
    assert got


def test_parse_status_counts(spark):
    folder = data_dir("odd")
    status = lr.page_parse_status(spark, folder)
    assert status.filter(~F.col("ok") & (F.col("links") > 0)).count() == 0
    assert status.filter(~F.col("ok") & F.col("has_body")).count() == 0
    total_links = status.agg(F.sum("links")).first()[0]
    per_record = lr.link_edges(spark, folder).count()
    assert total_links >= per_record


def test_vertex_dictionary_rejects_collisions(spark):
    vertices = spark.createDataFrame([("a",), ("b",)], "vertex string")
    ok = g.vertex_dictionary(vertices).collect()
    assert len({r["vid"] for r in ok}) == 2
    colliding = g.vertex_dictionary(vertices, id_expr=lambda c: F.lit(7).cast("bigint"))
    try:
        colliding.collect()
    except Exception as e:
        assert "collision" in str(e)
    else:
        raise AssertionError("collision not detected")


def test_transition_weights(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "src string, dst string")
    by_src = {(r["src"], r["dst"]): r["weight"] for r in g.transition_matrix(edges).collect()}
    assert by_src == {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "c"): 1.0}
    by_dst = {(r["src"], r["dst"]): r["weight"] for r in g.transition_matrix(edges, by="dst").collect()}
    assert by_dst == {("a", "b"): 1.0, ("a", "c"): 0.5, ("b", "c"): 0.5}


def test_dump_file_report_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    rows = spark.read.parquet(folder + "/dump_lines.parquet").collect()
    want = {}
    for r in rows:
        lines, records, malformed, links = want.get(r["file"], (0, 0, 0, 0))
        lines += 1
        line = r["line"]
        if ":" in line and line.index(":") > 0 and "~" not in line[: line.index(":")]:
            page, html = line.split(":", 1)
            records += 1
            handler = _Anchors()
            try:
                xml.sax.parseString(html.encode("utf-8"), handler)
                links += len({t for t in map(_target, handler.hrefs) if t and t != page})
            except Exception:
                malformed += 1
        want[r["file"]] = (lines, records, malformed, links)
    got = {r["file"]: (r["lines"], r["records"], r["malformed"], r["links"]) for r in lr.dump_file_report(spark, folder).collect()}
    assert got == want


def brute_force_graph(lines):
    """Records, pages, edges and vertex facts computed in plain Python."""
    records = []
    for line in lines:
        if ":" in line and line.index(":") > 0 and "~" not in line[: line.index(":")]:
            page, html = line.split(":", 1)
            handler = _Anchors()
            try:
                xml.sax.parseString(html.encode("utf-8"), handler)
                ok = True
            except Exception:
                ok = False
            records.append((page, ok))
    edges = brute_force_edges(lines)
    pages = {p for p, _ in records}
    vertices = pages | {d for _, d in edges}
    out_deg = {v: 0 for v in vertices}
    in_deg = {v: 0 for v in vertices}
    for s, d in edges:
        out_deg[s] += 1
        in_deg[d] += 1
    return records, pages, edges, vertices, out_deg, in_deg


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_graph_tables_match_brute_force(spark, name):
    folder = data_dir(name)
    lines = [r["line"] for r in spark.read.parquet(folder + "/dump_lines.parquet").collect()]
    records, pages, edges, vertices, out_deg, in_deg = brute_force_graph(lines)
    assert {(r["src"], r["dst"]) for r in lr.link_edges(spark, folder).collect()} == edges
    got_v = {r["vertex"]: (r["has_record"], r["out_degree"], r["in_degree"]) for r in lr.graph_vertices(spark, folder).collect()}
    assert got_v == {v: (v in pages, out_deg[v], in_deg[v]) for v in vertices}
    got_out = {r["vertex"]: r["links"] for r in lr.out_links(spark, folder).collect()}
    assert got_out == {v: sorted(d for s, d in edges if s == v) for v in vertices}
    got_in = {r["vertex"]: r["sources"] for r in lr.in_links(spark, folder).collect()}
    assert got_in == {v: sorted(s for s, d in edges if d == v) for v in vertices if in_deg[v] > 0}
    dangling = {r["vertex"] for r in lr.dangling_vertices(spark, folder).collect()}
    assert dangling == {v for v in vertices if out_deg[v] == 0}
    uncrawled = {r["vertex"]: r["in_degree"] for r in lr.uncrawled_targets(spark, folder).collect()}
    assert uncrawled == {v: in_deg[v] for v in vertices if v not in pages}
    counts = lr.graph_counts(spark, folder).first().asDict()
    assert counts == {
        "records": len(records),
        "pages": len(pages),
        "vertices": len(vertices),
        "edges": len(edges),
        "dangling": len(dangling),
        "uncrawled": len(uncrawled),
        "malformed": sum(1 for _, ok in records if not ok),
    }


def test_pages_are_scanned_a_few_at_a_time():
    count = 3 * anchors.SLICE + 1
    html = '<html><div id="bodyContent"><a href="./x.html"/></div></html>'
    batch = pa.RecordBatch.from_pydict(
        {"line_id": list(range(count)), "page": [f"p{i}" for i in range(count)], "html": [html] * count}
    )
    scanned = list(anchors.anchor_scanner()(iter([batch])))
    assert max(b.num_rows for b in scanned) <= anchors.SLICE
    assert [i for b in scanned for i in b.column("line_id").to_pylist()] == list(range(count))
    assert all(h == ["./x.html"] for b in scanned for h in b.column("hrefs").to_pylist())
