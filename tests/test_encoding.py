"""The saved encoder, indicator examples, linear weights and the scoring stream.  Records are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tarn.operators import models as md
from tarn.operators import observations as ob
from tarn.operators.encoding import RecordEncoder, fit_encoder
from tarn.plans import indicator_models as im
from tarn.plans import observation_models as om
from tarn.session import run_path
from tarn.sources.tables import read_table
from tarn.streaming import score_stream as ss
from tests.compare import data_dir

ROLES = ["skip", "numeric", "categorical", "geo", "geo", "label"]


@pytest.fixture(scope="module")
def small(spark):
    """Records of a table with six columns."""
    rows = [
        ("a", ["a", "4", "2", "1.5", "2.5", "1"]),
        ("b", ["b", "8", "2", "1.5", "?", "0"]),
        ("c", ["c", "?", "?", "x", "2.5", "0"]),
        ("d", ["d", "X", "12", "", "", "X"]),
        ("e", ["e", "0", "3.0", "0", "1", "?"]),
    ]
    return spark.createDataFrame(rows, "id string, fields array<string>")


def vectors(encoder, records) -> dict[str, list[float]]:
    return {r["id"]: r["features"].toArray().tolist() for r in encoder.transform(records).collect()}


def test_another_layout_is_encoded(small):
    assert vectors(fit_encoder(small, ROLES), small) == {
        "a": [0, 4, 2, 1.5, 2.5, 0],
        "b": [0, 8, 2, 0, 0, 0],
        "c": [0, 4, 2, 0, 0, 0],
        "d": [0, 1, 12, 0, 0, 0],
        "e": [0, 0, 3, 0, 1, 0],
    }
    encoder = fit_encoder(small, ROLES, arity=4, fill_categories=False)
    assert [(p, c) for _, p, c in encoder.slots()] == [(1, None), (2, None), (3, 0), (3, 1), (3, 2), (3, 3), (4, None), (5, None), (6, None)]
    assert {k: v[2:6] for k, v in vectors(encoder, small).items()} == {
        "a": [0, 0, 1, 0],
        "b": [0, 0, 1, 0],
        "c": [1, 0, 0, 0],
        "d": [0, 0, 0, 0],
        "e": [0, 0, 0, 1],
    }


def test_another_layout_is_scored_by_a_reloaded_unit(spark, small):
    encoder = fit_encoder(small, ROLES, arity=4)
    labelled = small.withColumn("label", ob.label_value(F.get("fields", 5), "zero"))
    unit = PipelineModel(stages=[encoder, md.tree(2, 8).fit(encoder.transform(labelled))])
    path = run_path(spark, "encoder_test")
    md.save_model(unit, path)
    back = PipelineModel.load(path)
    assert isinstance(back.stages[0], RecordEncoder)
    assert back.stages[0].getOrDefault("fills") == encoder.getOrDefault("fills")
    assert back.transform(small).select("id", "prediction").collect() == unit.transform(small).select("id", "prediction").collect()


def test_encoder_without_fills_gives_the_plain_features(spark):
    records = om.observation_rows(spark, data_dir("sf0.001"))
    plain = RecordEncoder(roles=ob.ROLES, fills=[0.0] * ob.FIELDS)
    want = {r["id"]: r["features"].toArray().tolist() for r in om.example_vectors(records, "zero").collect()}
    assert vectors(plain, records) == want


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def number(text: str) -> float | None:
    if text == "X":
        return 1.0
    try:
        found = float(text)
    except ValueError:
        return None
    return found if math.isfinite(found) and text == text.strip() else None


def test_one_hot_examples(spark, folder):
    records = {r["id"]: r["fields"] for r in om.observation_rows(spark, folder).collect()}
    labels = {r["id"]: r["label"] for r in om.label_rows(spark, folder).collect()}
    parts = {r["id"]: r["split"] for r in om.holdout_split(spark, folder).collect()}
    sums = defaultdict(list)
    for i in labels:
        for p in ob.positions_with("numeric"):
            text = records[i][p - 1]
            if parts[i] == "train" and text not in ("X", "0"):
                sums[p].append(0.0 if text == "?" else number(text))
    means = {p: sum(x for x in v if x is not None) / max(1, sum(x is not None for x in v)) for p, v in sums.items()}
    want = {}
    for i, label in labels.items():
        fields, slot, some = records[i], 0, False
        located = all(number(fields[p - 1]) is not None for p in ob.GEO_POSITIONS)
        for p, role in enumerate(ob.ROLES, start=1):
            text = fields[p - 1]
            if role == "categorical":
                code = 0 if text == "?" else number(text) if text != "X" else None
                if code in range(10):
                    want[i, slot + int(code)] = (parts[i], label, p, int(code), 1.0)
                    some = True
                slot += 10
                continue
            value = means.get(p, 0.0) if role == "numeric" and text == "?" else number(text) or 0.0
            if value and (role == "numeric" or (role == "geo" and located)):
                want[i, slot] = (parts[i], label, p, None, value)
                some = True
            slot += 1
        if not some:
            want[i, -1] = (parts[i], label, None, None, 0.0)
    got = {
        (r["id"], r["slot"]): (r["split"], r["label"], r["position"], r["code"], r["value"])
        for r in im.one_hot_examples(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    assert all(got[k][:4] == want[k][:4] and got[k][4] == pytest.approx(want[k][4], rel=1e-9) for k in want)


def test_target_weights(spark):
    folder = data_dir("sf0.01")
    lines = read_table(spark, folder, "checklists")
    train, test, _ = im.store_indicator_examples(spark, lines, run_path(spark, "weights_test"))
    rows = {r["slot"]: r for r in im.target_weights(spark, folder).collect()}
    assert sorted(rows) == list(range(2269))
    assert (rows[966]["position"], rows[966]["code"]) == (964, 3)
    assert (rows[993]["position"], rows[993]["code"], rows[993]["name"] is None) == (967, None, False)
    seen = {int(k) for r in train.collect() for k in r["features"].toArray().nonzero()[0]}
    assert all(r["weight"] == 0 for k, r in rows.items() if k not in seen)
    assert any(r["weight"] for r in rows.values())
    assert rows[26]["weight"] == rows[0]["weight"] == 0


def test_stream_stops_and_resumes_with_the_saved_unit(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.001"), "checklists")
    scorer = ss.train_scorer(lines, run_path(spark, "stream_test"))
    new = read_table(spark, data_dir("sf0.001"), "checklists_new")
    line = new.where("line not like 'SAMPLING%'").orderBy("line_id").first()["line"]
    fields = line.split(",")
    fields[ob.LABEL_POSITION - 1], fields[11] = "5", "changed"
    extra = [(-1, line), (-2, ",".join(fields)), (-3, "too,short"), (-4, line + ",long")]
    source, out = str(tmp_path / "in"), run_path(spark, "stream_test")
    new.coalesce(1).write.parquet(source)
    ss.start_scoring(spark, scorer, source, out).awaitTermination()
    spark.createDataFrame(extra, ss.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):
        ss.start_scoring(spark, scorer, source, out).awaitTermination()
    got = spark.read.parquet(out + "/scored").collect()
    good = [r["line_id"] for r in ob.split_fields(new).where(f"size(fields) = {ob.FIELDS} and fields[0] != '{ob.HEADER_TOKEN}'").collect()]
    assert sorted(r["line_id"] for r in got) == sorted(good + [-1, -2])
    by_id = {r["line_id"]: r["prediction"] for r in got}
    assert by_id[-1] == by_id[-2]
    assert {-3, -4} <= {r["line_id"] for r in spark.read.parquet(out + "/rejected").collect()}
    written = [r["value"] for r in spark.read.text(out + "/predictions").collect()]
    assert sorted(written) == sorted(f"{r['id']},{r['prediction']}" for r in got)


def test_score_stream_reads_the_whole_table(spark, folder):
    new = read_table(spark, folder, "checklists_new").collect()
    want = {r["line_id"] for r in new if r["line"].count(",") == ob.FIELDS - 1 and not r["line"].startswith(ob.HEADER_TOKEN + ",")}
    got = ss.score_stream(spark, folder).collect()
    assert len(got) == len(want) and {r["line_id"] for r in got} == want
    assert {r["prediction"] for r in got} <= {0.0, 1.0}
