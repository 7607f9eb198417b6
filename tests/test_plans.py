"""Plan shapes: no cartesian products, Python only in the page scan, pushed-down scans."""

from __future__ import annotations

import re

import pytest

from tarn.plans import link_ranking as lr
from tarn.plans import observation_models as om
from tarn.plans import sparse_product as sp
from tests.compare import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [sp.product, sp.matrix_vector, om.column_means, om.assemble_features, om.geo_assign,
     lr.link_edges, lr.graph_vertices, lr.in_links],
)
def test_no_cartesian_product(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("query", [sp.product, om.column_means, om.assemble_features])
def test_no_python_outside_page_scan(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_page_scan_is_the_only_python_stage(spark):
    text = plan_text(lr.link_edges(spark, data_dir("sf0.001")))
    assert text.count("MapInArrow") == 1


def test_matrix_vector_shuffles_cells_for_the_join_and_the_sums_only(spark):
    text = plan_text(sp.matrix_vector(spark, data_dir("sf0.001")))
    assert not re.search(r"hashpartitioning\(i#\d+L, j#", text)
