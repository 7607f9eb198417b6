"""Values of the model queries: projections, margins, tuning, stored models and scored records."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from tarn.operators import models as md
from tarn.plans import link_ranking as lr
from tarn.plans import observation_models as om
from tests.compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def test_labels(spark, folder):
    """Labels of the labelled records in the test part."""
    part = {r["id"] for r in om.holdout_split(spark, folder).collect() if r["split"] == "test"}
    return {r["id"]: r["label"] for r in om.label_rows(spark, folder).collect() if r["id"] in part}


def test_pca_project_matches_numpy_up_to_sign(spark, folder):
    rows = om.example_vectors(om.observation_rows(spark, folder)).collect()
    x = np.array([r["features"].toArray() for r in rows])
    _, _, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    expected = dict(zip([r["id"] for r in rows], np.abs(x @ axes[:5].T)))
    got = {r["id"]: np.abs(np.array(r[1:])) for r in om.pca_project(spark, folder).collect()}
    assert got.keys() == expected.keys()
    scale = max(np.max(v) for v in expected.values())
    assert max(np.max(np.abs(got[k] - expected[k])) for k in expected) < 1e-6 * scale


def test_svm_margins_are_weights_times_features(spark, folder, test_labels):
    train, test = om.prepared_splits(spark, folder, "svm_test")
    weights = md.svm(150, 0.01).fit(train).coefficients.toArray()
    expected = {r["id"]: float(weights @ r["features"].toArray()) for r in test.collect()}
    got = {r["id"]: r["margin"] for r in om.train_svm(spark, folder).collect()}
    assert got.keys() == test_labels.keys()
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_forest_scores_the_test_part(spark, folder, test_labels):
    rows = om.train_forest(spark, folder).collect()
    assert {r["id"]: r["label"] for r in rows} == test_labels
    assert {r["prediction"] for r in rows} <= {0.0, 1.0}


def test_described_trees_have_their_depth_and_nodes(spark, folder):
    rows = om.describe_model(spark, folder).collect()
    assert [r["tree"] for r in rows] == list(range(30))
    for r in rows:
        assert r["depth"] <= 2 and r["nodes"] <= 2 ** (r["depth"] + 1) - 1
        assert r["rules"].count("Predict:") == (r["nodes"] + 1) // 2


def test_reloaded_model_predicts_the_same(spark, folder, test_labels):
    rows = om.store_model(spark, folder).collect()
    assert {r["id"] for r in rows} == test_labels.keys()
    assert all(r["prediction"] == r["reloaded"] for r in rows)


def test_grid_search_scores_every_setting(spark, folder):
    grid = {"trees": [1, 3], "depth": [3, 4], "bins": [20]}
    rows = om.grid_search(spark, folder, grid=grid).collect()
    assert {(r["trees"], r["depth"], r["bins"]) for r in rows} == {(1, 3, 20), (1, 4, 20), (3, 3, 20), (3, 4, 20)}
    train, test = om.prepared_splits(spark, folder, "grid_test")
    scored = md.predictions(md.forest(3, 4, 20).fit(train), test, ["label"]).collect()
    accuracy = sum(r["label"] == r["prediction"] for r in scored) / len(scored)
    assert [r["accuracy"] for r in rows if (r["trees"], r["depth"]) == (3, 4)] == [pytest.approx(accuracy)]


def test_random_search_keeps_the_first_best_trial(spark, folder):
    rows = sorted(om.random_search(spark, folder).collect(), key=lambda r: r["trial"])
    assert len({(r["bins"], r["depth"], r["rounds"]) for r in rows}) == 6
    top = max(r["accuracy"] for r in rows)
    assert [r["trial"] for r in rows if r["best"]] == [next(r["trial"] for r in rows if r["accuracy"] == top)]


@pytest.mark.parametrize("job", [om.predict_records, om.tuned_classify, lambda s, f: om.tuned_classify(s, f, tune=False)])
def test_every_new_record_is_scored(spark, folder, job):
    rows = job(spark, folder).collect()
    ids = [r["id"] for r in om.observation_rows(spark, folder, "checklists_new").collect()]
    assert sorted(r["id"] for r in rows) == sorted(ids)
    assert {r["prediction"] for r in rows} <= {0.0, 1.0}


def test_cluster_sizes_count_the_nearest_points(spark, folder):
    centres = om.geo_cluster(spark, folder, k=5).collect()
    points = np.array([(r["lat"], r["lon"]) for r in om.geo_points(spark, folder).collect()])
    places = np.array([(r["lat"], r["lon"]) for r in centres])
    nearest = ((points[:, None] - places[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert [r["records"] for r in centres] == np.bincount(nearest, minlength=len(centres)).tolist()


def test_forest_holdout_uses_the_test_part_of_the_sample(spark):
    folder = data_dir("sf0.1")
    rows = {r["id"]: r["label"] for r in om.forest_holdout(spark, folder).collect()}
    sample = {r["id"] for r in om.sample_records(spark, folder).collect()}
    part = {r["id"] for r in om.holdout_split(spark, folder).collect() if r["split"] == "test"}
    labels = {r["id"]: r["label"] for r in om.label_rows(spark, folder, unknown="zero").collect()}
    assert rows == {i: labels[i] for i in sample & part}


@pytest.mark.parametrize("top,ranks", [(lr.top_pages_drain, lr.pagerank_drain), (lr.top_pages_crawled, lr.pagerank_crawled)])
def test_top_pages_of_the_other_formulas(spark, folder, top, ranks):
    every = {r["vertex"]: r["rank"] for r in ranks(spark, folder).collect()}
    best = sorted(every, key=lambda v: (-round(every[v], 9), v.encode()))[:100]
    assert [r["vertex"] for r in sorted(top(spark, folder).collect(), key=lambda r: r["pos"])] == best
