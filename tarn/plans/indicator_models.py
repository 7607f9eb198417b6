"""Examples for linear models, with categories spread over indicator slots, and what such a model learns from them."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import evaluation as ev
from tarn.operators import models as md
from tarn.operators import observations as ob
from tarn.operators.encoding import fit_encoder, slot_table
from tarn.plans.observation_models import store_examples
from tarn.session import run_path
from tarn.sources.sinks import sink_report
from tarn.sources.tables import read_table


def store_indicator_examples(spark: SparkSession, lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the labelled records of ``lines`` as vectors in a train and a test part, and return both and their slots.

    Unknown numbers take their field's mean over the train part.  ``folder`` also gets the encoder with these means
    (``encoder``), the means as a table (``fills``) and what each slot stands for (``slots``).
    """
    labelled = ob.labelled_records(ob.observation_rows(lines)).withColumn("split", ob.split_part())
    labelled.write.parquet(folder + "/records")
    records = spark.read.parquet(folder + "/records")
    encoder = fit_encoder(records.where("split = 'train'"), arity=ob.CATEGORY_ARITY, fill_categories=False)
    encoder.save(folder + "/encoder")
    fills = list(enumerate(encoder.getOrDefault("fills"), start=1))
    spark.createDataFrame(fills, "position int, fill double").coalesce(1).write.parquet(folder + "/fills")
    slot_table(spark, encoder, ob.header_names(lines)).coalesce(1).write.parquet(folder + "/slots")
    vectors = encoder.transform(records).select("id", "label", "features")
    return *store_examples(vectors, folder + "/examples"), spark.read.parquet(folder + "/slots")


def one_hot_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored examples in long form: (id, split, label, slot, position, code, value) per non-zero slot."""
    lines = read_table(spark, data_dir, "checklists")
    train, test, slots = store_indicator_examples(spark, lines, run_path(spark, "one_hot_examples"))
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    cells = md.vector_long_form(both, ["id", "split", "label"])
    # One row for each slot of the vectors.
    return cells.join(F.broadcast(slots), "slot", "left").select("id", "split", "label", "slot", "position", "code", "value")


def target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slot, position, code, name, weight): how strongly each column and category value speaks for the target.

    A record's score is the sum of weight times value over its slots; above 0 it is predicted to have the target.
    The accuracy on the test part goes to a report beside the stored weights.
    """
    folder = run_path(spark, "target_weights")
    train, test, slots = store_indicator_examples(spark, read_table(spark, data_dir, "checklists"), folder)
    model = md.tuned_linear().fit(train).bestModel
    # A slot that no training example sets has nothing to learn from.
    used = train.select(F.posexplode(vector_to_array("features"))).where("col != 0").select("pos").distinct()
    seen = {row["pos"] for row in used.collect()}
    weights = [(k, float(w) if k in seen else 0.0) for k, w in enumerate(model.coefficients.toArray())]
    table = slots.join(F.broadcast(spark.createDataFrame(weights, "slot int, weight double")), "slot")
    table.select("slot", "position", "code", "name", "weight").write.parquet(folder + "/weights")
    found = ev.eval_accuracy(md.predictions(model, test, ["label"])).first()
    sink_report(spark, {"test_rows": found["rows"], "test_accuracy": found["accuracy"]}, folder + "/report")
    return spark.read.parquet(folder + "/weights")
