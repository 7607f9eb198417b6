"""Reports on observation records: seasonal sightings, species seen together, drift of new records and their fills."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarn.functions.numbers import decimal_number
from tarn.operators import observations as ob
from tarn.operators.running import running_sums
from tarn.session import run_path
from tarn.sources.tables import read_table
from tarn.sources.text import scan_tuples

MONTH_POSITION = 6
FIRST_SPECIES, LAST_SPECIES = 20, 953


def monthly_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species column and month: records with a known field, how many saw the species, and its mean count.

    'X' (seen but not counted) is a sighting but has no part in the mean count.
    """
    lines = read_table(spark, data_dir, "checklists")
    month = decimal_number(ob.field(MONTH_POSITION))
    dated = ob.observation_rows(lines).withColumn("month", month).where(F.col("month").isin(*range(1, 13)))
    species = F.slice("fields", FIRST_SPECIES, LAST_SPECIES - FIRST_SPECIES + 1)
    cells = dated.select(F.col("month").cast("int").alias("month"), F.posexplode(species).alias("at", "text"))
    value = ob.decode(F.col("text"))
    counted = F.when((value > 0) & (F.col("text") != "X"), value)
    months = cells.groupBy((F.col("at") + FIRST_SPECIES).alias("position"), "month").agg(
        F.count(value).alias("records"), F.count_if(value > 0).alias("seen"), F.avg(counted).alias("mean_count")
    )
    share = F.when(F.col("records") > 0, F.col("seen") / F.col("records"))
    return months.join(F.broadcast(ob.header_names(lines)), "position", "left").select(
        "position", "name", "month", "records", "seen", share.alias("share"), "mean_count"
    )


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature column of the new records lies from the training records.

    ``distance`` is the largest gap between the two cumulative distributions of a column, from 0 to 1.
    """
    old = ob.observation_rows(read_table(spark, data_dir, "checklists"))
    new = ob.observation_rows(read_table(spark, data_dir, "checklists_new"))
    return distribution_gaps(old, new, run_path(spark, "column_drift"))


def distribution_gaps(old: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    """(position, known_old, known_new, mean_old, mean_new, distance) for numeric and categorical positions.

    Equal values are counted first.  The cumulative counts run over all columns in one range-partitioned order, and
    each column subtracts what the columns before it hold, so no task gets a whole column.
    """
    spark = old.sparkSession
    sides = [
        ob.exploded(records, ("numeric", "categorical")).select(
            "position", ob.decode(F.col("text")).alias("value"), F.lit(is_old).alias("old"), F.lit(1 - is_old).alias("new")
        )
        for records, is_old in ((old, 1), (new, 0))
    ]
    known = sides[0].unionByName(sides[1]).where(F.col("value").isNotNull())
    known.groupBy("position", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).write.parquet(
        folder + "/counts"
    )
    counts = spark.read.parquet(folder + "/counts")

    # One row per column position, 1,657 at most.
    every = spark.createDataFrame([(p,) for p in ob.positions_with("numeric", "categorical")], "position int")
    sums = counts.groupBy("position").agg(
        F.sum("old").alias("known_old"),
        F.sum("new").alias("known_new"),
        F.sum(F.col("value") * F.col("old")).alias("sum_old"),
        F.sum(F.col("value") * F.col("new")).alias("sum_new"),
    )
    totals = every.join(sums, "position", "left").fillna(0, ["known_old", "known_new"])
    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "position",
        "known_old",
        "known_new",
        F.coalesce(F.sum("known_old").over(earlier), F.lit(0)).alias("old_before"),
        F.coalesce(F.sum("known_new").over(earlier), F.lit(0)).alias("new_before"),
    ).where((F.col("known_old") > 0) & (F.col("known_new") > 0))
    running = running_sums(counts, [F.col("position"), F.col("value")], ["old", "new"], folder + "/running")
    old_share = (F.col("old_run") - F.col("old_before")) / F.col("known_old")
    new_share = (F.col("new_run") - F.col("new_before")) / F.col("known_new")
    gaps = running.join(F.broadcast(bases), "position").groupBy("position").agg(
        F.max(F.abs(old_share - new_share)).alias("distance")
    )
    means = [
        F.when(F.col(f"known_{side}") > 0, F.col(f"sum_{side}") / F.col(f"known_{side}")).alias(f"mean_{side}")
        for side in ("old", "new")
    ]
    return totals.join(gaps, "position", "left").select("position", "known_old", "known_new", *means, "distance")


def fill_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero values of the records to score, unknown ones filled with the training records' means and modes.

    The fill values are kept as ``(index,value)`` text lines with 0-based indices and read back from there.
    """
    folder = run_path(spark, "fill_new_records")
    ob.observation_rows(read_table(spark, data_dir, "checklists")).write.parquet(folder + "/records")
    records = spark.read.parquet(folder + "/records")
    fills = ob.column_means(records).unionByName(ob.column_modes(records).withColumnRenamed("mode", "mean"))
    line = F.format_string("(%s,%s)", (F.col("position") - 1).cast("string"), F.col("mean").cast("string"))
    fills.where(F.col("mean").isNotNull()).select(line.alias("value")).write.text(folder + "/fills")
    stored = scan_tuples(spark, folder + "/fills", "slot int, fill double")
    new = ob.observation_rows(read_table(spark, data_dir, "checklists_new"))
    return ob.fill_unknown(new, stored.select((F.col("slot") + 1).alias("position"), "fill"))


def items_together(sets: DataFrame, size: int) -> DataFrame:
    """(a, b, together): how many of the ``seen`` arrays of numbers below ``size`` hold both ``a`` and ``b``, a <= b.

    Each task counts its own rows in one matrix of ``size`` by ``size``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((size, size), np.int64)
        for batch in batches:
            seen = batch.column("seen")
            marks = np.zeros((len(seen), size), np.float32)
            marks[np.repeat(np.arange(len(seen)), np.diff(seen.offsets)), seen.flatten()] = 1
            together += (marks.T @ marks).astype(np.int64)
        a, b = np.nonzero(np.triu(together))
        columns = [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(together[a, b])]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "together"])

    counts = sets.select("seen").mapInArrow(count, "a int, b int, together long")
    return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))


def species_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which species are reported together on one checklist, and how much more often than chance would have it.

    (position_a, position_b, name_a, name_b, seen_a, seen_b, together, lift) for pairs seen together at least once.
    Pairs are counted before the shuffle, so widespread species form no hot group.
    """
    lines, folder = read_table(spark, data_dir, "checklists"), run_path(spark, "species_pairs")
    species = F.slice("fields", FIRST_SPECIES, LAST_SPECIES - FIRST_SPECIES + 1)
    present = F.transform(species, lambda text, i: F.when(ob.decode(text) > 0, i))
    ob.observation_rows(lines).select(F.array_compact(present).alias("seen")).write.parquet(folder + "/seen")
    records = spark.read.parquet(folder + "/seen")
    positions = [(F.col(side) + FIRST_SPECIES).alias(f"position_{side}") for side in ("a", "b")]
    counts = items_together(records, LAST_SPECIES - FIRST_SPECIES + 1)
    counts.select(*positions, "together").write.parquet(folder + "/pairs")
    pairs = spark.read.parquet(folder + "/pairs")

    # One row for each species.
    own = pairs.where("position_a = position_b").select(F.col("position_a").alias("position"), F.col("together").alias("seen"))
    own = own.join(ob.header_names(lines), "position", "left")
    found = pairs.where("position_a < position_b")
    for side in ("a", "b"):
        named = own.select(*[F.col(c).alias(f"{c}_{side}") for c in ("position", "name", "seen")])
        found = found.join(F.broadcast(named), f"position_{side}")
    lift = F.col("together") * F.lit(float(records.count())) / (F.col("seen_a").cast("double") * F.col("seen_b"))
    columns = [f"{c}_{side}" for c in ("position", "name", "seen") for side in ("a", "b")]
    return found.select(*columns, "together", lift.alias("lift"))
