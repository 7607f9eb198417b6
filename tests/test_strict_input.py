"""Text that looks right but is not: line ends after numbers, undefined entities, ids with quotes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarn.functions.numbers import decimal_number, strict_long, whole_number
from tarn.operators import matrix as m
from tarn.operators.anchors import scan_anchors
from tarn.plans.observation_models import _stored_predictions
from tarn.plans.sparse_product import multiply_text_files

PAGE = '<html><div id="bodyContent"><a href="./b.html"/>{}</div></html>'
DOCTYPE = '<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN" "http://www.w3.org/TR/xhtml1/DTD/xhtml1-strict.dtd">'


def test_numbers_with_a_line_end_are_rejected(spark):
    rows = spark.createDataFrame([("2015",), ("2015\r",), ("2015\n",), ("3 ",)], "t string")
    got = rows.select(strict_long("t"), whole_number("t"), decimal_number("t")).collect()
    assert [tuple(r) for r in got] == [(2015, 2015, 2015.0), *[(None, None, None)] * 3]


def test_matrix_line_with_a_line_end_is_rejected(spark):
    rows = spark.createDataFrame([(1, "a", "0, 1, 3.5"), (2, "a", "0, 1, 3.5\n")], "line_id long, matrix string, line string")
    assert [r["ok"] for r in m.parse_cells(rows).orderBy("line_id").collect()] == [True, False]


@pytest.mark.parametrize("declaration", ["", '<?xml version="1.0"?>', '<?xml version="1.0" standalone="no"?>'])
def test_undefined_entities_make_a_page_malformed(declaration):
    for start in (declaration, declaration + DOCTYPE):
        assert scan_anchors(start + PAGE.format("")) == (True, True, ["./b.html"])
        assert scan_anchors(start + PAGE.format("&nbsp;")) == (False, False, [])
        assert scan_anchors(start + PAGE.format('<a href="&eacute;"/>')) == (False, False, [])


def test_predictions_keep_their_ids(spark, tmp_path):
    ids = ["S1", '"S2', '"S3"', "", "a b"]
    scored = spark.createDataFrame([(x, 1.0) for x in ids], "id string, prediction double")
    assert sorted(r["id"] for r in _stored_predictions(scored, str(tmp_path)).collect()) == sorted(ids)


def test_heavy_inner_index_is_split_without_changing_the_product(spark):
    a = spark.range(300).select((F.col("id") % 60).alias("i"), (F.col("id") % 7).alias("j"), F.col("id").cast("double").alias("v"))
    b = spark.range(200).select((F.col("id") % 7).alias("i"), (F.col("id") % 50).alias("j"), F.lit(2.0).alias("v"))
    a, b = (x.groupBy("i", "j").agg(F.sum("v").alias("v")) for x in (a, b))
    whole, split = (sorted(map(tuple, m.multiply(a, b, task_terms=n).collect())) for n in (10**9, 50))
    assert whole == split and whole


def test_text_matrix_times_identity_is_itself(spark, tmp_path):
    (tmp_path / "a.txt").write_text("0, 1, 2.5\n3, 0, -1\n2, 2, 4.0\n")
    (tmp_path / "i.txt").write_text("".join(f"{k}, {k}, 1\n" for k in range(4)))
    got = multiply_text_files(spark, str(tmp_path / "a.txt"), str(tmp_path / "i.txt"), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [(0, 1, 2.5), (2, 2, 4.0), (3, 0, -1.0)]
