"""Readers and writers: round trips through files."""

from __future__ import annotations

import bz2
import os

from pyspark.sql import functions as F

from tarn.operators import graph as g
from tarn.operators import matrix as mx
from tarn.sources import libsvm, sinks, text
from tarn.sources.store import GRAPH_TABLES, load_graph_table, store_graph


def test_page_dump_tree_plain_and_bz2(spark, tmp_path):
    lines_a = ['a:<html><div id="bodyContent"><a href="./b.html"/></div></html>', "no colon"]
    lines_b = ['b:<html><div id="bodyContent"><a href="./a.html"/></div></html>']
    (tmp_path / "x" / "y").mkdir(parents=True)
    (tmp_path / "x" / "one.txt").write_text("\n".join(lines_a) + "\n")
    with bz2.open(tmp_path / "x" / "y" / "two.txt.bz2", "wt") as f:
        f.write("\n".join(lines_b) + "\n")
    lines = text.scan_page_dump(spark, str(tmp_path / "x"))
    assert sorted(r["line"] for r in lines.collect()) == sorted(lines_a + lines_b)
    edges = {(r["src"], r["dst"]) for r in g.build_graph(lines).edges.collect()}
    assert edges == {("a", "b"), ("b", "a")}


def test_matrix_text_round_trip(spark, tmp_path):
    cells = spark.createDataFrame([(2, 10, 1.5), (10, 2, -3.0), (2, 9, 4.0)], "i long, j long, v double")
    out = str(tmp_path / "m")
    sinks.sink_matrix(cells, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert lines == ["2, 9, 4.0", "2, 10, 1.5", "10, 2, -3.0"]
    raw = spark.read.text(out).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("a").alias("matrix"), F.col("value").alias("line")
    )
    back = {(r["i"], r["j"], r["v"]) for r in mx.matrix_cells(raw).collect()}
    assert back == {(2, 10, 1.5), (10, 2, -3.0), (2, 9, 4.0)}


def test_ranking_file_styles(spark, tmp_path):
    top = spark.createDataFrame([(2, "b", 0.25), (1, "a", 0.5)], "pos int, vertex string, rank double")
    sinks.sink_ranking(top, str(tmp_path / "t"), "tab")
    assert [r["value"] for r in spark.read.text(str(tmp_path / "t")).collect()] == ["0.5\ta", "0.25\tb"]
    sinks.sink_ranking(top, str(tmp_path / "u"), "tuple")
    assert [r["value"] for r in spark.read.text(str(tmp_path / "u")).collect()] == ["(0.5,a)", "(0.25,b)"]


def test_report_and_tuples(spark, tmp_path):
    sinks.sink_report(spark, {"a": 1, "b": [0.5]}, str(tmp_path / "r"))
    assert sinks.read_report(spark, str(tmp_path / "r")) == {"a": 1, "b": [0.5]}
    (tmp_path / "fill.txt").write_text("(3,0.5)\n(10,2.0)\n")
    fills = text.scan_tuples(spark, str(tmp_path / "fill.txt"), "position int, fill double").collect()
    assert [(r["position"], r["fill"]) for r in fills] == [(3, 0.5), (10, 2.0)]


def test_libsvm_round_trip(spark, tmp_path):
    encoded = spark.createDataFrame([(1.0, [0.0, 2.5, 0.0, 1.0]), (0.0, [0.0, 0.0, 0.0, 0.0])], "label double, values array<double>")
    out = str(tmp_path / "svm")
    libsvm.write_libsvm(encoded, out)
    back = libsvm.read_libsvm(spark, out, num_features=4).collect()
    got = sorted((r["label"], tuple(r["features"].toArray())) for r in back)
    assert got == [(0.0, (0.0, 0.0, 0.0, 0.0)), (1.0, (0.0, 2.5, 0.0, 1.0))]


def test_store_graph_reads_back(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, "f", 'a:<html><div id="bodyContent"><a href="./b.html"/><a href="./c.html"/></div></html>'),
         (2, "f", 'b:<html><div id="bodyContent"><a href="./a.html"/></div></html>')],
        "line_id long, file string, line string",
    )
    graph = g.build_graph(lines)
    store_graph(graph, str(tmp_path / "g"))
    counts = {t: load_graph_table(spark, str(tmp_path / "g"), t).count() for t in GRAPH_TABLES}
    assert counts == {"in_link_chunks": 3, "out_links": 3, "in_links": 3, "dictionary": 3, "ranks": 3}
    ranks = load_graph_table(spark, str(tmp_path / "g"), "ranks").collect()
    assert all(abs(r["rank"] - 1 / 3) < 1e-15 for r in ranks)
    assert os.path.isdir(str(tmp_path / "g" / "records"))


def test_ranking_job_from_text_tree(spark, tmp_path):
    from tarn.plans.link_ranking import top_pages_from_dump

    def page(name, targets):
        links = "".join(f'<a href="./{t}.html">x</a>' for t in targets)
        return f'{name}:<html><body><div id="bodyContent">{links}</div></body></html>'

    (tmp_path / "dump" / "part").mkdir(parents=True)
    (tmp_path / "dump" / "a.txt").write_text(page("a", ["b", "c"]) + "\n" + page("b", ["c", "e"]) + "\n")
    with bz2.open(tmp_path / "dump" / "part" / "b.txt.bz2", "wt") as f:
        f.write(page("c", ["a"]) + "\n" + page("d", ["c"]) + "\n" + page("f", []) + "\n")
    out = str(tmp_path / "out")
    top = top_pages_from_dump(spark, str(tmp_path / "dump"), out).collect()
    assert [r["vertex"] for r in top] == ["a", "c", "b", "e", "d", "f"]
    assert abs(top[0]["rank"] - 0.301103737) < 1e-9
    lines = [r["value"] for r in spark.read.text(out + "/top").collect()]
    assert lines[0].endswith("\ta") and len(lines) == 6
    assert sinks.read_report(spark, out + "/report")["vertices"] == 6


def test_positional_csv_drops_headers_anywhere(spark, tmp_path):
    (tmp_path / "s.csv").write_text("yearID,teamID,salary\n2000,T,10\nyearID,teamID,salary\n2001,U,\"5\n")
    rows = text.scan_csv(spark, str(tmp_path / "s.csv"), "year string, team string, salary string", "yearID").collect()
    assert [tuple(r) for r in rows] == [("2000", "T", "10"), ("2001", "U", '"5')]


def test_matrix_reader(spark, tmp_path):
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "a.txt").write_text("0, 1, 2.5\n3.0,4,1\nbad\n")
    got = sorted((r["i"], r["j"], r["v"]) for r in text.scan_matrix(spark, str(tmp_path / "m")).collect())
    assert got == [(0, 1, 2.5), (3, 4, 1.0)]
