"""Observation records: decoding, statistics, encodings, splits and checking SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarn.operators import evaluation as ev
from tarn.operators import observations as ob
from tarn.plans import observation_models as om
from tarn.plans import observation_sql as q
from tests.compare import assert_same_rows, data_dir, duck_rows


def record(spark, rid, values: dict[int, str], default="0"):
    fields = [default] * ob.FIELDS
    fields[0] = rid
    for pos, text in values.items():
        fields[pos - 1] = text
    return fields


def records_df(spark, rows):
    return spark.createDataFrame([(i, r[0], r) for i, r in enumerate(rows)], "line_id long, id string, fields array<string>")


def test_numeric_and_label_decoding(spark):
    df = spark.createDataFrame([("4",), ("0",), ("X",), ("?",), ("abc",)], "t string")
    got = [r[0] for r in df.select(ob.decode(F.col("t"))).collect()]
    assert got == [4.0, 0.0, 1.0, None, None]
    labels = [r[0] for r in df.select(ob.label_value(F.col("t"))).collect()]
    assert labels == [1.0, 0.0, 1.0, None, None]
    zero = [r[0] for r in df.select(ob.label_value(F.col("t"), "zero")).collect()]
    assert zero == [1.0, 0.0, 1.0, 0.0, 0.0]


def test_mean_mode_and_one_hot(spark):
    numeric = 20
    cat = 1020
    texts_mean = ["4", "8", "0", "X", "?"]
    texts_mode = ["0", "0", "0", "5", "5", "2", "2", "?"]
    rows = []
    for i in range(8):
        values = {cat: texts_mode[i]}
        if i < len(texts_mean):
            values[numeric] = texts_mean[i]
        else:
            values[numeric] = "junk"
        rows.append(record(spark, f"S{i}", values))
    recs = records_df(spark, rows)
    means = {r["position"]: r["mean"] for r in ob.column_means(recs).collect()}
    assert means[numeric] == 4.0
    modes = {r["position"]: r["mode"] for r in ob.column_modes(recs).collect()}
    assert modes[cat] == 2.0
    assert modes[1021] is None
    hot_rows = records_df(
        spark, [record(spark, "A", {cat: "3"}), record(spark, "B", {cat: "?"}), record(spark, "C", {cat: "-1"}),
                record(spark, "D", {cat: "12"}), record(spark, "E", {cat: "7.0"})]
    )
    hot = {(r["id"], r["position"]): r["slot"] for r in ob.one_hot(hot_rows).filter(F.col("position") == cat).collect()}
    assert hot == {("A", cat): 3, ("B", cat): 0, ("E", cat): 7}


def test_fold_summary(spark):
    scores = spark.createDataFrame([(0, 0.7), (1, 0.8), (2, 0.9)], "fold int, score double")
    rows = ev.cv_summary(scores).collect()
    assert all(abs(r["mean"] - 0.8) < 1e-12 and abs(r["stddev"] - 0.1) < 1e-12 and r["folds"] == 3 for r in rows)


def test_observation_rows_filtering(spark):
    header = ",".join([ob.HEADER_TOKEN] + ["H"] * (ob.FIELDS - 1))
    good = ",".join(["S1"] + ["0"] * (ob.FIELDS - 1))
    dup = ",".join(["S1"] + ["1"] * (ob.FIELDS - 1))
    short = ",".join(["S2"] + ["0"] * 10)
    lines = spark.createDataFrame([(5, good), (9, dup), (1, header), (3, short)], "line_id long, line string")
    rows = ob.observation_rows(lines).collect()
    assert [(r["line_id"], r["id"], r["fields"][1]) for r in rows] == [(5, "S1", "0")]
    assert [r["line_id"] for r in ob.rejected_lines(lines).collect()] == [3]
    names = ob.header_names(lines).filter(F.col("position") == 1).first()["name"]
    assert names == ob.HEADER_TOKEN


def test_splits_partition_records(spark):
    folder = data_dir("sf0.01")
    records = om.observation_rows(spark, folder)
    folds = om.kfold_split(spark, folder)
    assert folds.count() == records.count() == folds.select("id").distinct().count()
    assert {r["fold"] for r in folds.collect()} <= set(range(5))
    split = {r["split"] for r in om.holdout_split(spark, folder).collect()}
    assert split <= {"train", "test"}


def test_examples_round_trip(spark):
    folder = data_dir("sf0.001")
    direct = om.assemble_features(spark, folder)
    stored = om.prepare_examples(spark, folder).drop("split")
    assert_same_rows(stored.collect(), direct.collect())


NAMES = [
    "observation_rows",
    "column_roles",
    "column_drop",
    "sentinel_decode",
    "label_rows",
    "geo_points",
    "sample_records",
    "holdout_split",
    "kfold_split",
    "missing_report",
    "column_means",
    "column_modes",
    "impute_values",
    "one_hot",
    "assemble_features",
    "prepare_examples",
    "index_categories",
    "examples_libsvm",
    "geo_assign",
    "cluster_cost",
    "eval_accuracy",
    "eval_mse",
    "eval_roc",
    "eval_pr",
    "cv_summary",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_checking_sql(spark, folder, name):
    path = data_dir(folder)
    _, expected = duck_rows(getattr(q, name.upper() + "_SQL"), path)
    assert_same_rows(getattr(om, name)(spark, path).collect(), expected)


def test_plain_mean_and_zero_fill(spark):
    rows = [record(spark, f"S{i}", {20: t}) for i, t in enumerate(["4", "8", "0", "X", "?"])]
    recs = records_df(spark, rows)
    plain = {r["position"]: r["mean"] for r in ob.column_means(recs, rule="plain").collect()}
    assert plain[20] == (4 + 8 + 0 + 1) / 4
    zero = ob.impute_values(recs).filter(F.col("position") == 20).collect()
    assert sorted(r["value"] for r in zero) == [1.0, 4.0, 8.0]


def test_sample_rows_by_key_is_reproducible(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("id"))
    a = {r["id"] for r in ob.sample_rows(df, 0.1, 7, key="id").collect()}
    b = {r["id"] for r in ob.sample_rows(df, 0.1, 7, key="id").collect()}
    assert a == b and 100 < len(a) < 300
    assert ob.sample_rows(df, 0.5, 7).count() > 0
