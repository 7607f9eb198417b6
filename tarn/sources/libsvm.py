"""LIBSVM text: ``label index:value ...`` with 1-based ascending indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_libsvm(encoded: DataFrame, path: str, values_col: str = "values", label: str = "label") -> None:
    """Write (label, values array) rows as LIBSVM lines, non-zero values only."""
    pairs = F.filter(
        F.transform(
            F.col(values_col),
            lambda v, i: F.when(v != 0, F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string"))),
        ),
        lambda x: x.isNotNull(),
    )
    line = F.concat_ws(" ", F.col(label).cast("string"), F.array_join(pairs, " "))
    encoded.select(F.rtrim(line).alias("value")).write.mode("overwrite").text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """(label, features) with a sparse vector per line."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)
