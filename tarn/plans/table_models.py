"""Training and scoring of tables that are described only by a list of column roles."""

from __future__ import annotations

from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import models as md
from tarn.operators import table_roles as tr
from tarn.session import run_path
from tarn.sources.tables import read_table

#: Roles of the batting table's columns, for the question which batters hit home runs.
BATTING_ROLES = Path(__file__).with_name("batting_roles.csv")


def classify_rows(rows: DataFrame, roles: dict[str, str], folder: str) -> DataFrame:
    """Boosted trees learn from the train part of ``rows``; its test part with ``label`` and ``prediction``.

    Every column comes back unchanged in the struct ``row``.  ``folder`` gets the examples, the model and the scores.
    """
    spark = rows.sparkSession
    tr.labelled_table(rows, roles).write.partitionBy("part").parquet(folder + "/examples")
    examples = spark.read.parquet(folder + "/examples").select("part", "row", "label", "inputs.*")
    numbers = [c for c in examples.columns if c.startswith("n")]
    categories = [c for c in examples.columns if c.startswith("c")]
    trees = md.mixed_inputs(md.gbt(30, 2, 0.1, 32), numbers, categories)
    md.save_model(trees.fit(examples.where("part = 'train'").drop("row")), folder + "/model")
    scored = PipelineModel.load(folder + "/model").transform(examples.where("part = 'test'"))
    scored.select("row", "label", "prediction").write.parquet(folder + "/scored")
    return spark.read.parquet(folder + "/scored")


def classify_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "batting",
    roles_path: str | None = None,
    keep: tuple[str, ...] = ("player_id", "year_id", "stint", "team_id"),
) -> DataFrame:
    """The rows of a table's test part: the columns ``keep``, then ``label`` and ``prediction``.

    By default the table is ``batting``; another one comes with the file of its ``column,role`` lines.
    """
    if roles_path is None:
        lines = BATTING_ROLES.read_text(encoding="utf-8").split()
        roles = tr.checked_roles(dict(line.split(",") for line in lines))
    else:
        roles = tr.read_roles(spark, roles_path)
    scored = classify_rows(read_table(spark, data_dir, table), roles, run_path(spark, "classify_table"))
    return scored.select(*[F.col("row").getField(c).alias(c) for c in keep], "label", "prediction")
