"""Feature vectors, Spark ML trainers and model persistence."""

from __future__ import annotations

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer, VectorAssembler, VectorIndexer, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators.observations import FIELDS

SEED = 20240
# Spark ML keeps about 20 KB for each example while it trains trees.
TASK_EXAMPLES = 8192


def to_vectors(df: DataFrame, values_col: str = "values", out: str = "features", size: int = FIELDS) -> DataFrame:
    """Turn an array column of ``size`` doubles into a (compressed, usually sparse) ML vector."""
    dense = df.withColumn("_dense", array_to_vector(F.col(values_col))).drop(values_col)
    # The hint spares the assembler a look at the first row, for which Spark would shuffle all records once more.
    sized = VectorSizeHint(inputCol="_dense", size=size, handleInvalid="optimistic").transform(dense)
    return VectorAssembler(inputCols=["_dense"], outputCol=out).transform(sized).drop("_dense")


def spread_examples(examples: DataFrame) -> DataFrame:
    """Stored examples in so many partitions that no training task holds much over ``TASK_EXAMPLES``.

    Sparse examples are small on disk, so Spark would read very many of them in one task.
    """
    parts = -(-examples.count() // TASK_EXAMPLES)
    return examples.repartition(parts) if parts > examples.rdd.getNumPartitions() else examples


def vector_long_form(df: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
    """(keep..., slot, value) per non-zero slot of a vector column; (-1, 0) for an all-zero vector."""
    from tarn.operators.observations import nonzero_slots

    arr = vector_to_array(F.col(features))
    return df.select(*keep, F.explode(nonzero_slots(arr)).alias("p")).select(
        *keep, F.col("p.slot").cast("int").alias("slot"), F.col("p.value").alias("value")
    )


def tree(depth: int = 6, bins: int = 32) -> DecisionTreeClassifier:
    """Binary Gini tree, every feature continuous."""
    return DecisionTreeClassifier(impurity="gini", maxDepth=depth, maxBins=bins, seed=SEED)


def forest(trees: int = 100, depth: int = 25, bins: int = 64, subset: str = "auto") -> RandomForestClassifier:
    """Gini random forest."""
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=bins, impurity="gini", featureSubsetStrategy=subset, seed=SEED
    )


def gbt(rounds: int = 30, depth: int = 2, rate: float = 0.1, bins: int = 32) -> GBTClassifier:
    """Log-loss gradient-boosted trees."""
    return GBTClassifier(lossType="logistic", maxIter=rounds, maxDepth=depth, stepSize=rate, maxBins=bins, seed=SEED)


def logistic() -> LogisticRegression:
    """Binary logistic regression, no intercept, no penalty, L-BFGS to its default convergence."""
    return LogisticRegression(fitIntercept=False, regParam=0.0, family="binomial")


def svm(iterations: int = 150, reg: float = 0.01) -> LinearSVC:
    """Linear SVM, hinge loss, L2 penalty, no intercept, no scaling."""
    return LinearSVC(maxIter=iterations, regParam=reg, fitIntercept=False, standardization=False)


def l1_logistic(reg: float = 1.0, iterations: int = 12) -> LogisticRegression:
    """Logistic regression with an L1 penalty and no intercept."""
    return LogisticRegression(elasticNetParam=1.0, regParam=reg, maxIter=iterations, fitIntercept=False)


def tuned_linear(penalties: tuple[float, ...] = (0.01, 0.03, 0.05, 0.1)) -> TrainValidationSplit:
    """Logistic regression without intercept that drops unhelpful features.

    The penalty is the one that predicts a quarter of the training rows best after learning from the others.
    """
    linear = LogisticRegression(fitIntercept=False, elasticNetParam=0.5, maxIter=50, family="binomial")
    return TrainValidationSplit(
        estimator=linear,
        estimatorParamMaps=ParamGridBuilder().addGrid(linear.regParam, list(penalties)).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        trainRatio=0.75,
        parallelism=len(penalties),
        seed=SEED,
    )


def mixed_inputs(estimator, numbers: list[str], categories: list[str]) -> Pipeline:
    """``estimator`` on numeric columns and on indicators of text columns; nulls and new texts share an indicator."""
    indexed, marked = ([f"{c}_{kind}" for c in categories] for kind in ("index", "marks"))
    stages = []
    if categories:
        order = "alphabetAsc"
        stages.append(StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep", stringOrderType=order))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=marked, dropLast=False))
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=numbers + marked, outputCol="features"), estimator])


def isotonic() -> IsotonicRegression:
    """Non-decreasing least-squares fit on a single double feature, each row counting ``weight`` times."""
    return IsotonicRegression(
        isotonic=True, featuresCol="feature", labelCol="label", weightCol="weight", predictionCol="fitted"
    )


def pca(k: int = 5) -> PCA:
    return PCA(k=k, inputCol="features", outputCol="components")


def category_indexer(max_categories: int = 4) -> VectorIndexer:
    return VectorIndexer(maxCategories=max_categories, inputCol="features", outputCol="indexed")


def category_maps(spark: SparkSession, model) -> DataFrame:
    """(slot, value, index) of a fitted vector indexer: one row per categorical slot and value."""
    rows = [(int(s), float(v), int(i)) for s, m in model.categoryMaps.items() for v, i in m.items()]
    return spark.createDataFrame(rows, "slot int, value double, index int")


def predictions(model: Model, df: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., prediction) for every row of ``df``."""
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))


def margins(model: Model, df: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., margin): the raw, unthresholded linear score w.x."""
    raw = vector_to_array(F.col("rawPrediction"))
    return model.transform(df).select(*keep, F.get(raw, 1).alias("margin"))


def save_model(model: Model, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(cls, path: str):
    """Load a model saved by ``save_model``; ``cls`` is the model class (e.g. GBTClassificationModel)."""
    return cls.load(path)


def describe_trees(spark: SparkSession, model) -> DataFrame:
    """(tree, depth, nodes, rules) for each tree of a fitted tree model or ensemble."""
    trees = getattr(model, "trees", None) or [model]
    rows = [(i, int(t.depth), int(t.numNodes), t.toDebugString) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int, rules string")


def indexed_pipeline(estimator, max_categories: int = 4):
    """Index labels and low-cardinality feature slots, train ``estimator``, and map predictions back to labels.

    The fitted pipeline adds ``predicted_label`` in the original label values.
    """
    from pyspark.ml.feature import IndexToString

    labels = StringIndexer(
        inputCol="label", outputCol="indexed_label", stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    # Values unseen in training get an extra index rather than failing the scoring job.
    slots = VectorIndexer(
        maxCategories=max_categories, inputCol="features", outputCol="indexed_features", handleInvalid="keep"
    )
    model = estimator.copy().setLabelCol("indexed_label").setFeaturesCol("indexed_features")
    back = IndexToString(inputCol="prediction", outputCol="predicted_label")
    return Pipeline(stages=[labels, slots, model, back])


def fit_indexed(estimator, train: DataFrame, max_categories: int = 4):
    """Fit ``indexed_pipeline`` and wire the label names into the final stage."""
    from pyspark.ml import PipelineModel

    pipe = indexed_pipeline(estimator, max_categories)
    fitted = pipe.fit(train)
    labels = fitted.stages[0].labels
    fitted.stages[-1].setLabels(labels)
    return PipelineModel(stages=fitted.stages)
