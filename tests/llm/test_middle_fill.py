"""Rearranged texts against a plain rewrite of the rule, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn.llm.middle_fill import SkipList, document_middles, fill_in_middle, point_starts, restored, unit_starts
from tests.compare import data_dir

TEXTS = [
    None,
    "",
    "word",
    "Two words, and a number: 12",
    "naïve café 東京 🙂🙂 end",
    "has a mark <S> inside",
    "ends with half a mark <",
    "\n\t \r\n",
    "long " * 5000 + "é" * 3000 + "z" * 70000,
    "tie",
    "tie",
]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    psm = f"<P>{prefix}<S>{suffix}<M>{middle}"
    spm = f"<S>{suffix}<P>{prefix}<M>{middle}"
    form, output = ("spm", spm) if h[3] % 100 < 20 else ("psm", psm)
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_every_text_is_cut_and_restored(spark):
    rows = [(k if k % 7 else None, t, "extra") for k, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found]
    assert sorted(got, key=repr) == sorted((expected(i, t) for i, t, _ in rows), key=repr)
    assert all(r["back"] == r["text"] for r in found)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_every_rank_of_the_skip_list(seed):
    letters = np.random.default_rng(seed).choice(list("abC é東\n<"), 3000 * seed + 1, p=[0.3, 0.2, 0.1, 0.1, 0.1, 0.1, 0.05, 0.05])
    text = "".join(letters)
    data = np.frombuffer(text.encode(), np.uint8)
    index = SkipList(unit_starts(data, np.array([0, len(data)])), point_starts(data))
    ends = [0, *(m.end() for m in re.finditer(r"(?s)[A-Za-z]+|[^A-Za-z]", text))]
    assert index.units == len(ends) - 1
    assert [index.points_before(k) for k in range(len(ends))] == ends


def test_document_digests(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()
    want = set()
    for doc_id, text in docs:
        *head, output = expected(doc_id, text)
        want.add((*head, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text or ""))))
    assert {tuple(r) for r in document_middles(spark, folder).collect()} == want
