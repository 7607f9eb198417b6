"""Models: properties that hold whatever the fitted parameters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tarn.operators import evaluation as ev
from tarn.operators import models as md
from tarn.operators import observations as ob
from tarn.plans import observation_models as om
from tests.compare import data_dir


def pav(xs, ys):
    """Isotonic least squares by pooling adjacent violators, equal x pooled first."""
    order = sorted(set(xs))
    sums = {x: 0.0 for x in order}
    counts = {x: 0 for x in order}
    for x, y in zip(xs, ys):
        sums[x] += y
        counts[x] += 1
    blocks = [[sums[x], counts[x], [x]] for x in order]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] / out[-2][1] > out[-1][0] / out[-1][1]:
            s, c, k = out.pop()
            out[-1][0] += s
            out[-1][1] += c
            out[-1][2] += k
    return {x: s / c for s, c, k in out for x in k}


def test_isotonic_matches_pool_adjacent_violators(spark):
    folder = data_dir("sf0.01")
    fit = {r["feature"]: r["fitted"] for r in om.train_isotonic(spark, folder).collect()}
    labelled = om.observation_rows(spark, folder)
    from tarn.operators import observations as ob

    pts = ob.labelled_records(labelled).select(ob.decode(ob.field(3)).alias("x"), "label").filter(F.col("x").isNotNull()).collect()
    want = pav([p["x"] for p in pts], [p["label"] for p in pts])
    assert set(fit) == set(want)
    assert max(abs(fit[x] - want[x]) for x in want) < 1e-9
    xs = sorted(fit)
    assert all(fit[a] <= fit[b] + 1e-12 for a, b in zip(xs, xs[1:]))


def test_reloaded_model_predicts_the_same(spark):
    rows = om.store_model(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["prediction"] == r["reloaded"] for r in rows)


def test_trainers_score_every_test_record(spark):
    folder = data_dir("sf0.01")
    test_ids = {r["id"] for r in om.prepared_splits(spark, folder)[1].collect()}
    for fn in (om.train_tree, om.train_gbt, om.train_logistic, om.train_l1):
        rows = fn(spark, folder).collect()
        assert {r["id"] for r in rows} == test_ids
        assert {r["prediction"] for r in rows} <= {0.0, 1.0}


def test_cross_validation_picks_one_best_fold(spark):
    rows = om.cross_validate(spark, data_dir("sf0.01")).collect()
    assert sorted(r["fold"] for r in rows) == list(range(5))
    assert sum(r["best"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["accuracy"], -r["fold"]))
    assert next(r for r in rows if r["best"])["fold"] == best["fold"]


def test_exact_auc_against_brute_force(spark):
    rng = np.random.default_rng(5)
    scores = rng.integers(0, 6, 300) / 5.0
    labels = (rng.random(300) < 0.4 + 0.1 * scores).astype(float)
    df = spark.createDataFrame([(float(s), float(y)) for s, y in zip(scores, labels)], "score double, label double")
    auc = ev.eval_roc(df).first()["auc"]
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc - want) < 1e-12


def test_classify_scores_every_new_record(spark):
    folder = data_dir("sf0.001")
    rows = om.classify(spark, folder).collect()
    new_ids = {r["id"] for r in om.observation_rows(spark, folder, "checklists_new").collect()}
    assert {r["id"] for r in rows} == new_ids
    assert {r["prediction"] for r in rows} <= {0.0, 1.0}


def test_classify_honours_the_algorithm_switch(spark, tmp_path):
    from pyspark.ml.classification import RandomForestClassificationModel

    folder = data_dir("sf0.001")
    lines = spark.read.parquet(folder + "/checklists.parquet")
    new = spark.read.parquet(folder + "/checklists_new.parquet")
    out = str(tmp_path / "forest")
    rows = om.classify_job(spark, lines, new, out, algo="forest", use_geo=False).collect()
    assert {r["prediction"] for r in rows} <= {0.0, 1.0}
    model = RandomForestClassificationModel.load(out + "/folds/fold-0")
    assert model.getNumTrees == 100


def test_indexed_pipeline_maps_predictions_back(spark):
    from tarn.operators import models as md

    train, test = om.prepared_splits(spark, data_dir("sf0.01"))
    model = md.fit_indexed(md.tree(4, 32), train)
    out = model.transform(test).select("label", "prediction", "predicted_label").collect()
    assert out
    labels = sorted({str(r["label"]) for r in train.select("label").distinct().collect()})
    assert {r["predicted_label"] for r in out} <= set(labels)
    for r in out:
        assert r["predicted_label"] == labels[int(r["prediction"])]


def test_stored_examples_reload(spark, tmp_path):
    from tarn.operators import observations as ob

    records = om.observation_rows(spark, data_dir("sf0.001"))
    examples = om.example_vectors(records)
    train, test = om.store_examples(examples, str(tmp_path / "ex"))
    parts = {r["id"]: r["split"] for r in ob.holdout_split(records).collect()}
    assert {parts[r["id"]] for r in train.collect()} == {"train"}
    assert {parts[r["id"]] for r in test.collect()} == {"test"}
    again_train, again_test = om.load_examples(spark, str(tmp_path / "ex"))
    def key(rows):
        return sorted((r["id"], r["label"], tuple(r["features"].toArray())) for r in rows)

    assert key(again_train.collect()) == key(train.collect())
    assert key(again_test.collect()) == key(test.collect())
    assert train.count() + test.count() == examples.count()


def test_cross_validation_beats_the_majority_at_scale(spark):
    folder = data_dir("sf0.1")
    rows = om.cross_validate(spark, folder).collect()
    examples = sum(r["rows"] for r in rows)
    labels = om.label_rows(spark, folder)
    share = labels.agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    assert examples >= 1000
    assert sum(r["accuracy"] for r in rows) / len(rows) >= majority - 0.02


def test_encoding_runs_no_job_of_its_own(spark):
    """A look at the first record would parse and shuffle all of them once more."""
    values = spark.range(3).selectExpr("id", f"array_repeat(double(id), {ob.FIELDS}) AS values")
    sc = spark.sparkContext
    sc.setJobGroup("encode-only", "")
    try:
        vectors = md.to_vectors(values)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("encode-only")
    assert [r["features"].size for r in vectors.collect()] == [ob.FIELDS] * 3


def test_records_are_shuffled_as_text(spark):
    lines = spark.createDataFrame([(2, "a,1,2"), (1, "a,3,"), (3, "b,,"), (4, "b,1")], "line_id bigint, line string")
    records = ob.observation_rows(lines, width=3)
    assert sorted(map(tuple, records.collect())) == [(1, "a", ["a", "3", ""]), (3, "b", ["b", "", ""])]
    shuffled = records._jdf.queryExecution().optimizedPlan().children().head().children().head().schema().simpleString()
    assert "array" not in shuffled
