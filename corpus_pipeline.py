"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; every result is written as Parquet and read
back before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.complement_packing import pack
from tarn.llm.passage_attention import GOOD, fit_quality_model, quality_score
from tarn.llm.random_secrets import discovery_limits, redact, secret_spans
from tarn.llm.simhash_links import keep_representatives
from tarn.llm.template_leaks import without_leaks
from tarn.llm.token_ids import vocabulary
from tarn.session import run_path
from tarn.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model does not count as good."""
    weights = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), weights, spark) >= GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_representatives(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    found = secret_spans(F.col("text"), discovery_limits(docs))
    return docs.withColumn("text", redact(F.col("text"), found))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token ids of all documents in training sequences of 2,048 tokens."""
    return pack(docs, vocabulary(spark), keep_ids=True, free_workers=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
