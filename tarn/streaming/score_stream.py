"""Scoring of observation lines as they arrive, with an encoder and a model that were saved as one unit.

Each micro-batch is written to folders named after its number, with the same content if it runs again, so a stopped
service resumes without losing or repeating a line.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.operators import models as md
from tarn.operators import observations as ob
from tarn.operators.encoding import fit_encoder
from tarn.session import run_path
from tarn.sources.sinks import sink_delimited
from tarn.sources.tables import read_table
from tarn.streaming.link_stream import is_folder

LINE_SCHEMA = "line_id bigint, line string"
SCORED_SCHEMA = "line_id bigint, id string, prediction double"


def train_scorer(lines: DataFrame, folder: str) -> str:
    """Fit boosted trees to the labelled records of ``lines``; the path of the saved encoder and model."""
    spark = lines.sparkSession
    ob.observation_rows(lines).write.parquet(folder + "/records")
    records = spark.read.parquet(folder + "/records")
    encoder = fit_encoder(records)
    encoder.transform(ob.labelled_records(records)).select("label", "features").write.parquet(folder + "/examples")
    model = md.gbt(30, 2, 0.1, 32).fit(md.spread_examples(spark.read.parquet(folder + "/examples")))
    md.save_model(PipelineModel(stages=[encoder, model]), folder + "/scorer")
    return folder + "/scorer"


def start_scoring(
    spark: SparkSession,
    scorer_path: str,
    source: str,
    folder: str,
    pattern: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start or resume scoring the Parquet files (``line_id``, ``line``) that arrive in ``source``.

    ``folder`` gets the tables ``scored`` and ``rejected`` (lines with the wrong number of fields), ``id,prediction``
    text lines in ``predictions``, and the checkpoint.  Header lines give no row.
    """
    scorer = PipelineModel.load(scorer_path)

    def score(lines: DataFrame, batch: int) -> None:
        fields = ob.split_fields(lines).where((F.size("fields") == ob.FIELDS) & (F.get("fields", 0) != ob.HEADER_TOKEN))
        predicted = scorer.transform(fields).select("line_id", F.get("fields", 0).alias("id"), "prediction")
        predicted.write.mode("overwrite").parquet(f"{folder}/scored/batch={batch}")
        stored = lines.sparkSession.read.schema(SCORED_SCHEMA).parquet(f"{folder}/scored/batch={batch}")
        sink_delimited(stored.select("id", "prediction"), f"{folder}/predictions/batch={batch}")
        ob.rejected_lines(lines).write.mode("overwrite").parquet(f"{folder}/rejected/batch={batch}")

    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    writer = reader.parquet(source).writeStream.foreachBatch(score).option("checkpointLocation", folder + "/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``checklists``, then score every line of ``checklists_new`` as a stream: (line_id, id, prediction)."""
    folder, name = run_path(spark, "score_stream"), "checklists_new.parquet"
    scorer = train_scorer(read_table(spark, data_dir, "checklists"), folder)
    source = data_dir.rstrip("/")
    whole = is_folder(spark, f"{source}/{name}")
    source, pattern = (f"{source}/{name}", None) if whole else (source, name)
    start_scoring(spark, scorer, source, folder, pattern, files_per_batch=100).awaitTermination()
    return spark.read.schema(SCORED_SCHEMA).option("recursiveFileLookup", "true").parquet(folder + "/scored")
