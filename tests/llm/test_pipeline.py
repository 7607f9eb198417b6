"""The chain of stages over made-up documents and over a table with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp
from tarn.llm.passage_attention import GOOD, fit_quality_model, quality_score
from tests.compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_the_whole_chain_ends_in_full_sequences_of_ids(spark, folder):
    rows = cp.run(spark, folder).collect()
    assert rows
    sequences: dict[int, list] = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        sole = np.frombuffer(r["ids"], "<u4")
        assert sole.max() < 49408
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_each_stage_decides_on_what_it_gets(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet").withColumn("n", F.lit(1))
    labels = spark.read.parquet(folder + "/labels.parquet")
    score = quality_score(F.col("text"), fit_quality_model(docs, labels), spark)
    good = {r["doc_id"] for r in docs.withColumn("score", score).where(F.col("score") >= GOOD).collect()}
    assert {r["doc_id"] for r in cp.keep_good(spark, docs, folder).collect()} == good

    # An exact copy, a null and an empty text, a repeated row and a text with a key, all made up.
    item = spark.read.parquet(folder + "/benchmark.parquet").where("length(text) > 100").first()["text"]
    plain = "the quiet harbour town kept its boats ready for the long winter storms of the north"
    rows = [(1, plain), (2, plain), (3, None), (4, ""), (5, "before " + item + " after"), (5, "before " + item + " after")]
    rows += [(6, "api_key = " + "Zk3vQ9xL2mN8bT5r" * 2 + " in a note on something else entirely")]
    small = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string")
    once = cp.keep_one_of_each(spark, small, folder)
    assert once.columns == small.columns
    assert sorted(r["doc_id"] for r in once.collect()) == [1, 3, 5, 6]
    assert {r["doc_id"] for r in cp.drop_leaks(spark, small, folder).collect()} == {1, 2, 3, 4, 6}
    hidden = {r["doc_id"]: r["text"] for r in cp.hide_secrets(spark, small, folder).collect()}
    assert "Zk3v" not in hidden[6] and hidden[1] == plain and hidden[3] is None


def test_empty_tables_pass_through(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet").limit(0)
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
