"""The edge stream survives a stop and a restart without losing or repeating edges."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tarn.operators import graph as g
from tarn.operators import models as md
from tarn.operators import observations as ob
from tarn.session import shared_path
from tarn.streaming.link_stream import link_edges_stream, start_edge_stream
from tarn.streaming.score_stream import train_scorer
from tests.compare import data_dir


def test_restart_gives_batch_edges(spark, tmp_path):
    lines = spark.read.parquet(data_dir("sf0.001") + "/dump_lines.parquet")
    source = tmp_path / "in"
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=3)
    table = str(tmp_path / "edges")
    checkpoint = str(tmp_path / "ck")
    parts[0].coalesce(1).write.parquet(str(source / "p0"))
    start_edge_stream(spark, str(source / "p0"), table, checkpoint).awaitTermination()
    first = spark.read.parquet(table).count()
    for part in parts[1:]:
        part.coalesce(1).write.mode("append").parquet(str(source / "p0"))
    start_edge_stream(spark, str(source / "p0"), table, checkpoint).awaitTermination()
    streamed = [(r["src"], r["dst"]) for r in spark.read.parquet(table).collect()]
    batch = {(r["src"], r["dst"]) for r in g.build_graph(lines).edges.collect()}
    assert len(streamed) == len(set(streamed))
    assert set(streamed) == batch
    assert first <= len(streamed)


def test_text_dump_stream(spark, tmp_path):
    source = tmp_path / "text"
    source.mkdir()
    (source / "a.txt").write_text('a:<html><div id="bodyContent"><a href="./b.html"/><a href="./c.html"/></div></html>\n')
    (source / "b.txt").write_text(
        'b:<html><div id="bodyContent"><a href="./a.html"/><a href="./b.html"/></div></html>\n'
        'a:<html><div id="bodyContent"><a href="./b.html"/></div></html>\n'
    )
    table = str(tmp_path / "edges")
    start_edge_stream(spark, str(source), table, str(tmp_path / "ck"), fmt="text").awaitTermination()
    edges = [(r["src"], r["dst"]) for r in spark.read.parquet(table).collect()]
    assert sorted(edges) == [("a", "b"), ("a", "c"), ("b", "a")]


def test_whole_table_is_streamed_however_it_is_stored(spark, tmp_path):
    """A folder of files, a grown folder and a replaced table all give the edges of the table as it is."""
    lines = spark.read.parquet(data_dir("sf0.001") + "/dump_lines.parquet")
    parts = lines.randomSplit([1.0, 1.0], seed=5)
    path = str(tmp_path / "dump_lines.parquet")

    def check(table):
        streamed = sorted(map(tuple, link_edges_stream(spark, str(tmp_path)).collect()))
        assert streamed == sorted(map(tuple, g.build_graph(table).edges.select("src", "dst").collect()))
        assert streamed

    parts[0].repartition(2).write.parquet(path)
    check(spark.read.parquet(path))
    parts[1].write.mode("append").parquet(path)
    check(lines)
    parts[1].write.mode("overwrite").parquet(path)
    check(spark.read.parquet(path))


def test_files_of_a_dump_are_streamed_together(spark, tmp_path):
    page = '<html><div id="bodyContent"><a href="./hub.html"/></div></html>'
    rows = [(i, "f", f"p{i}:{page}") for i in range(12)]
    lines = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    lines.repartition(6).write.parquet(str(tmp_path / "dump_lines.parquet"))
    commits = shared_path(spark, "runs", "link_edges_stream", "*", "checkpoint", "commits", "[0-9]*")
    before = set(glob.glob(commits))
    edges = link_edges_stream(spark, str(tmp_path))
    assert sorted(map(tuple, edges.collect())) == sorted((f"p{i}", "hub") for i in range(12))
    assert len(set(glob.glob(commits)) - before) == 1


def test_scorer_trains_on_a_bounded_number_of_examples_in_a_task(spark, tmp_path, monkeypatch):
    sizes = []

    class Trained(Exception):
        pass

    class Trainer:
        def fit(self, examples):
            sizes.extend(r["count"] for r in examples.groupBy(F.spark_partition_id()).count().collect())
            raise Trained

    monkeypatch.setattr(md, "TASK_EXAMPLES", 4, raising=False)
    monkeypatch.setattr(md, "gbt", lambda *_: Trainer())
    fields = F.array_repeat(F.lit("1"), ob.FIELDS - 1)
    lines = spark.range(100).select(F.col("id").alias("line_id"), F.concat_ws(",", "id", fields).alias("line"))
    with pytest.raises(Trained):
        train_scorer(lines, str(tmp_path))
    assert sum(sizes) == 100
    assert max(sizes) <= 8
