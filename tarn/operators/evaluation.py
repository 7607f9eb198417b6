"""Metrics of scored rows (label 0/1 with a score or prediction)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarn.operators.running import running_sums
from tarn.session import run_path


def eval_accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(rows, accuracy): share of rows whose prediction equals the label; null for no rows."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.count("*").alias("rows"), F.avg(hit).alias("accuracy"))


def eval_mse(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(rows, mse): mean squared error of the score."""
    return scored.agg(F.count("*").alias("rows"), F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("mse"))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(score, pos, neg) per distinct score, aggregated partially on the map side."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def eval_roc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(positives, negatives, auc): exact area under the ROC curve, equal scores counting one half.

    AUC = sum over scores s of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    """
    counts = score_counts(scored, label, score)
    folder = run_path(scored.sparkSession, "roc")
    ranked = running_sums(counts, [F.asc("score")], ["neg"], folder)
    wins = F.col("pos") * (F.col("neg_run") - F.col("neg") + F.col("neg") / 2.0)
    totals = ranked.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(wins).alias("wins"),
    )
    p, n = F.col("positives"), F.col("negatives")
    auc = F.when((p > 0) & (n > 0), F.col("wins") / (p.cast("double") * n.cast("double")))
    return totals.select(F.coalesce(p, F.lit(0)).alias("positives"), F.coalesce(n, F.lit(0)).alias("negatives"), auc.alias("auc"))


def eval_pr(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, recall, precision, area) per distinct score t, predicting positive when score >= t.

    The area is the trapezoid rule over recall of the points in decreasing t,
    starting from (recall 0, precision of the highest t).  Running counts come
    from a range-partitioned running sum; the previous point is found by a
    join on the running row number, so no step needs all thresholds in one task.
    """
    spark = scored.sparkSession
    counts = score_counts(scored, label, score).withColumn("one", F.lit(1))
    folder = run_path(spark, "pr")
    ranked = running_sums(counts, [F.desc("score")], ["pos", "neg", "one"], folder)
    total_pos = ranked.agg(F.sum("pos")).first()[0] or 0
    recall = F.col("pos_run") / F.lit(float(total_pos)) if total_pos else F.lit(None).cast("double")
    precision = F.col("pos_run") / (F.col("pos_run") + F.col("neg_run"))
    pts = ranked.select(
        F.col("score").alias("threshold"), F.col("one_run").alias("idx"), recall.alias("recall"), precision.alias("precision")
    )
    prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("recall").alias("r0"), F.col("precision").alias("p0"))
    first = pts.filter(F.col("idx") == 1).select("idx", F.lit(0.0).alias("r0"), F.col("precision").alias("p0"))
    pairs = pts.join(prev.unionByName(first), "idx")
    piece = (F.col("recall") - F.col("r0")) * (F.col("precision") + F.col("p0")) / 2.0
    area = pairs.agg(F.sum(piece)).first()[0] if total_pos else None
    return pts.select("threshold", "recall", "precision", F.lit(area).cast("double").alias("area"))


def cv_summary(scores: DataFrame, fold: str = "fold", score: str = "score") -> DataFrame:
    """Per fold: score, squared deviation from the mean, and on every row the mean, sample stddev and fold count.

    The input has one row per fold, so a window over all of it is bounded by k.
    """
    everything = Window.partitionBy()
    mean = F.avg(score).over(everything)
    return scores.select(
        F.col(fold).cast("int").alias("fold"),
        F.col(score).alias("score"),
        F.pow(F.col(score) - mean, 2).alias("sq_dev"),
        mean.alias("mean"),
        F.stddev_samp(score).over(everything).alias("stddev"),
        F.count("*").over(everything).alias("folds"),
    )
