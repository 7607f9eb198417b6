"""Wide-table queries: profile, encode, cluster, train, validate and score observation records."""

from __future__ import annotations

import math
import statistics
import time

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import evaluation as ev
from tarn.operators import geo
from tarn.operators import models as md
from tarn.operators import observations as ob
from tarn.operators import selection as sel
from tarn.operators.forest_depths import depth_accuracies
from tarn.plans.unit_cost import cheapest_unit
from tarn.session import remove_path, run_path
from tarn.sources.libsvm import read_libsvm, write_libsvm
from tarn.sources.sinks import sink_delimited, sink_report
from tarn.sources.tables import read_table

FOLDS = 5
FOLD_SEED = 435345
SPLIT_SEED = 1234
TRAIN_SHARE = 0.7
STAND_IN_POSITION = 1020
POINT_POSITIONS = [ob.LAT_POSITION, ob.LON_POSITION, ob.LABEL_POSITION]


def _lines(spark: SparkSession, data_dir: str, table: str = "checklists") -> DataFrame:
    return read_table(spark, data_dir, table)


def _records(
    spark: SparkSession, data_dir: str, table: str = "checklists", positions: list[int] | None = None
) -> DataFrame:
    return ob.observation_rows(_lines(spark, data_dir, table), positions)


def _stored_records(
    spark: SparkSession, data_dir: str, job: str, table: str = "checklists", positions: list[int] | None = None
) -> DataFrame:
    """Parsed records written once to the run folder, for queries that read them more than once."""
    folder = run_path(spark, job) + "/records"
    _records(spark, data_dir, table, positions).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- records and profiles


def observation_rows(spark: SparkSession, data_dir: str, table: str = "checklists") -> DataFrame:
    """(line_id, id, fields): one record per id, headers and wrong widths left out."""
    return _records(spark, data_dir, table)


def rejected_observations(spark: SparkSession, data_dir: str, table: str = "checklists") -> DataFrame:
    """Lines quarantined for having other than 1,657 fields."""
    return ob.rejected_lines(_lines(spark, data_dir, table))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, name, role, arity) of the 1,657 columns."""
    return ob.column_roles(spark, _lines(spark, data_dir))


def column_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line without fields 954, 955, 1017 and 1018."""
    return ob.drop_columns(_lines(spark, data_dir))


def sentinel_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero decoded numeric and label fields in long form."""
    return ob.sentinel_decode(_records(spark, data_dir))


def label_rows(spark: SparkSession, data_dir: str, unknown: str = "drop") -> DataFrame:
    """(id, label) from the target field."""
    return ob.label_rows(_records(spark, data_dir, positions=[ob.LABEL_POSITION]), unknown)


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, lat, lon) of located records."""
    return ob.geo_points(_records(spark, data_dir, positions=POINT_POSITIONS))


def sample_records(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Reproducible hash sample of the records."""
    return ob.sample_records(_records(spark, data_dir), fraction, seed).select("id", "fields")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, split) 70/30 by hashed id."""
    return ob.holdout_split(_records(spark, data_dir), TRAIN_SHARE, SPLIT_SEED)


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, fold) of five folds by hashed id."""
    return ob.kfold_split(_records(spark, data_dir), FOLDS, FOLD_SEED)


def missing_report(spark: SparkSession, data_dir: str, threshold: int = 5000) -> DataFrame:
    """Positions with more than ``threshold`` unknown fields."""
    return ob.missing_report(_records(spark, data_dir), threshold)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value per numeric column."""
    return ob.column_means(_records(spark, data_dir))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value per categorical column."""
    return ob.column_modes(_records(spark, data_dir))


def impute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero numeric and categorical values with '?' replaced by the column mean or mode."""
    records = _stored_records(spark, data_dir, "impute_values")
    return ob.impute_values(records, ob.column_means(records), ob.column_modes(records))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set indicator slots of the categorical columns."""
    return ob.one_hot(_records(spark, data_dir))


# ---------------------------------------------------------------- examples


def encoded_records(records: DataFrame, unknown: str = "drop", cluster=None) -> DataFrame:
    """(id, label, values): labelled records with their 1,657-slot feature arrays."""
    labelled = ob.labelled_records(records, unknown)
    if cluster is not None:
        return labelled.select("id", "label", ob.feature_values(F.col(cluster)).alias("values"))
    return labelled.select("id", "label", ob.feature_values().alias("values"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples in long form: (id, label, slot, value) per non-zero slot."""
    return ob.long_form(encoded_records(_records(spark, data_dir)))


def example_vectors(records: DataFrame, unknown: str = "drop") -> DataFrame:
    """(id, label, features) with features as an ML vector."""
    return md.to_vectors(encoded_records(records, unknown))


def store_examples(examples: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the examples (vector column) in a train and a test part, told by their ids, and reload both."""
    tagged = examples.withColumn("split", ob.split_part(TRAIN_SHARE, SPLIT_SEED))
    tagged.write.mode("overwrite").partitionBy("split").parquet(folder)
    return load_examples(examples.sparkSession, folder)


def load_examples(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Reload train and test examples stored by ``store_examples``, for later runs."""
    stored = spark.read.parquet(folder)
    return stored.filter(F.col("split") == "train").drop("split"), stored.filter(F.col("split") == "test").drop("split")


def prepared_splits(spark: SparkSession, data_dir: str, job: str = "prepare_examples") -> tuple[DataFrame, DataFrame]:
    return store_examples(example_vectors(_records(spark, data_dir)), run_path(spark, job) + "/examples")


def prepare_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and reloaded train/test examples in long form: (id, split, label, slot, value)."""
    train, test = prepared_splits(spark, data_dir)
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return md.vector_long_form(both, ["id", "split", "label"])


def index_categories(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """(slot, value, index) for slots with at most ``max_categories`` distinct values."""
    vectors = example_vectors(_records(spark, data_dir))
    model = md.category_indexer(max_categories).fit(vectors)
    return md.category_maps(spark, model)


def examples_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples written as LIBSVM text and read back: (label, features as 'index:value' text)."""
    folder = run_path(spark, "examples_libsvm")
    write_libsvm(encoded_records(_records(spark, data_dir)), folder + "/examples")
    back = read_libsvm(spark, folder + "/examples", num_features=ob.FIELDS)
    arr = vector_to_array(F.col("features"))
    pairs = F.filter(
        F.transform(arr, lambda v, i: F.when(v != 0, F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string")))),
        lambda x: x.isNotNull(),
    )
    return back.select("label", F.array_join(pairs, " ").alias("features"))


# ---------------------------------------------------------------- clustering


def geo_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the 100 grid centres for each located record."""
    return geo.geo_assign(geo_points(spark, data_dir), geo.grid_centres())


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and total squared distance to the nearest grid centre."""
    return geo.cluster_cost(geo_assign(spark, data_dir))


def geo_cluster(spark: SparkSession, data_dir: str, k: int = 100, iterations: int = 15) -> DataFrame:
    """k-means centres of the known coordinates, with the number of records in each."""
    points = ob.geo_points(_stored_records(spark, data_dir, "geo_cluster", positions=POINT_POSITIONS))
    model = geo.geo_cluster(points, k, iterations)
    sizes = geo.assign_with_model(model, points, F.col("lat"), F.col("lon")).groupBy("cluster").agg(
        F.count("*").alias("records")
    )
    return geo.centres_table(spark, model).join(sizes, "cluster", "left").select(
        "cluster", "lat", "lon", F.coalesce("records", F.lit(0)).alias("records")
    )


def pca_project(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each labelled record projected onto the top ``k`` principal components of the features."""
    vectors = example_vectors(_stored_records(spark, data_dir, "pca_project"))
    model = md.pca(k).fit(vectors)
    out = model.transform(vectors).select("id", vector_to_array("components").alias("c"))
    return out.select("id", *[F.get(F.col("c"), i).alias(f"pc{i + 1}") for i in range(k)])


# ---------------------------------------------------------------- trainers


def _fit_and_predict(spark: SparkSession, data_dir: str, estimator, job: str) -> DataFrame:
    train, test = prepared_splits(spark, data_dir, job)
    model = estimator.fit(train)
    return md.predictions(model, test, ["id", "label"])


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (depth 6, 32 bins) predictions on the test split."""
    return _fit_and_predict(spark, data_dir, md.tree(6, 32), "train_tree")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 25, 64 bins) predictions on the test split."""
    return _fit_and_predict(spark, data_dir, md.forest(100, 25, 64), "train_forest")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (30 rounds, depth 2) predictions on the test split."""
    return _fit_and_predict(spark, data_dir, md.gbt(30, 2, 0.1, 32), "train_gbt")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression without intercept: predictions on the test split."""
    return _fit_and_predict(spark, data_dir, md.logistic(), "train_logistic")


def train_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalised logistic regression: predictions on the test split."""
    return _fit_and_predict(spark, data_dir, md.l1_logistic(1.0, 12), "train_l1")


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM raw margins on the test split."""
    train, test = prepared_splits(spark, data_dir, "train_svm")
    return md.margins(md.svm(150, 0.01).fit(train), test, ["id", "label"])


def train_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic fit of the label on latitude: (feature, fitted) per distinct latitude."""
    labelled = ob.labelled_records(_records(spark, data_dir, positions=[ob.LAT_POSITION, ob.LABEL_POSITION]), "drop")
    located = labelled.select(ob.decode(ob.field(ob.LAT_POSITION)).alias("feature"), "label").filter(
        F.col("feature").isNotNull()
    )
    # Least squares sees a latitude's records only through their mean and number.
    folder = run_path(spark, "train_isotonic") + "/points"
    located.groupBy("feature").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")).write.parquet(
        folder
    )
    points = spark.read.parquet(folder)
    return md.isotonic().fit(points).transform(points).select("feature", "fitted")


def describe_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trees of the boosted model trained on the train split."""
    train, _ = prepared_splits(spark, data_dir, "describe_model")
    return md.describe_trees(spark, md.gbt(30, 2, 0.1, 32).fit(train))


def store_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the boosted model before saving and after reloading it.

    The location clusters are saved and reloaded as well; the job fails if their centres change on the way.
    """
    folder = run_path(spark, "store_model")
    clusters = geo.geo_cluster(geo_points(spark, data_dir), 100, 15)
    md.save_model(clusters, folder + "/clusters")
    centres = md.load_model(KMeansModel, folder + "/clusters").clusterCenters()
    if [list(c) for c in centres] != [list(c) for c in clusters.clusterCenters()]:
        raise RuntimeError("the reloaded location clusters differ from the saved ones")
    train, test = store_examples(example_vectors(_records(spark, data_dir)), folder + "/examples")
    model = md.gbt(30, 2, 0.1, 32).fit(train)
    md.save_model(model, folder + "/model")
    reloaded = md.load_model(GBTClassificationModel, folder + "/model")
    before = md.predictions(model, test, ["id"])
    after = md.predictions(reloaded, test, ["id"]).withColumnRenamed("prediction", "reloaded")
    return before.join(after, "id")


# ---------------------------------------------------------------- evaluation with a fixed scorer


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, score, prediction): score = field 1020 / 9 (0 when unknown), predict 1 from 5/9."""
    records = _records(spark, data_dir, positions=[ob.LABEL_POSITION, STAND_IN_POSITION])
    labelled = ob.labelled_records(records, "drop")
    score = F.coalesce(ob.decode(ob.field(STAND_IN_POSITION)), F.lit(0.0)) / 9.0
    scored = labelled.select("id", "label", score.alias("score"))
    return scored.withColumn("prediction", F.when(F.col("score") >= 5.0 / 9.0, 1.0).otherwise(0.0))


def eval_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.eval_accuracy(stand_in_scores(spark, data_dir))


def eval_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.eval_roc(stand_in_scores(spark, data_dir))


def eval_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.eval_pr(stand_in_scores(spark, data_dir))


def eval_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.eval_mse(stand_in_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold scores of the fixed scorer with their mean, sample stddev and squared deviations."""
    scored = stand_in_scores(spark, data_dir)
    fold = ob.fold_number(FOLDS, FOLD_SEED)
    hit = (F.col("label") == F.col("prediction")).cast("double")
    per_fold = scored.groupBy(fold.alias("fold")).agg(F.avg(hit).alias("score"))
    return ev.cv_summary(per_fold)


# ---------------------------------------------------------------- selection and whole jobs


def _fold_examples(records: DataFrame, cluster: str | None = None) -> DataFrame:
    examples = md.to_vectors(encoded_records(records, "drop", cluster))
    return examples.withColumn("fold", ob.fold_number(FOLDS, FOLD_SEED))


def cross_validate(spark: SparkSession, data_dir: str, parallelism: int = 5) -> DataFrame:
    """Five-fold validation of boosted trees: (fold, rows, accuracy, best)."""
    folder = run_path(spark, "cross_validate")
    examples = _fold_examples(_records(spark, data_dir))
    examples.write.mode("overwrite").parquet(folder + "/examples")
    stored = spark.read.parquet(folder + "/examples")
    results, best = sel.cross_validate(stored, lambda: md.gbt(10, 2, 0.1, 32), FOLDS, folder, parallelism)
    chosen = md.load_model(GBTClassificationModel, results[best].path)
    md.save_model(chosen, folder + "/best")
    rows = [(r.fold, r.rows, r.accuracy, i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double, best boolean")


RANDOM_GRID = {"bins": [32, 64], "depth": [2, 4, 6], "rounds": [10, 15, 20]}


def _boosted_trees(bins: int, depth: int, rounds: int):
    return md.gbt(rounds, depth, 0.1, bins)


def random_search(spark: SparkSession, data_dir: str, trials: int = 6, seed: int = 17, parallelism: int = 6) -> DataFrame:
    """Six distinct boosted-tree settings scored on the holdout split; the best model is saved."""
    train, test = prepared_splits(spark, data_dir, "random_search")
    folder = run_path(spark, "random_search")
    settings = sel.draw_grid(RANDOM_GRID, trials, seed)
    scored = sel.score_settings(train, test, settings, _boosted_trees, parallelism, folder)
    best = sel.best_of(scored)
    md.save_model(md.load_model(GBTClassificationModel, scored[best][2]), folder + "/best")
    rows = [(i + 1, s["bins"], s["depth"], s["rounds"], acc, i == best) for i, (s, acc, _) in enumerate(scored)]
    return spark.createDataFrame(rows, "trial int, bins int, depth int, rounds int, accuracy double, best boolean")


FOREST_GRID = {"trees": list(range(1, 11)), "depth": list(range(3, 9)), "bins": list(range(20, 31))}


def grid_search(
    spark: SparkSession, data_dir: str, parallelism: int = 8, grid: dict[str, list[int]] = FOREST_GRID
) -> DataFrame:
    """Every forest setting of the grid scored on the holdout split.

    Forests that differ in depth alone are the upper levels of the deepest one, so they are grown together.
    """
    train, test = prepared_splits(spark, data_dir, "grid_search")
    train = train.cache()
    test = test.cache()
    folder = run_path(spark, "grid_search") + "/forests"
    *shallow, deepest = sorted(set(grid["depth"]))
    grown = {**grid, "depth": [deepest]}
    settings = sel.draw_grid(grown, math.prod(map(len, grown.values())), 0)
    scored = sel.score_settings(
        train, test, settings, lambda trees, depth, bins: md.forest(trees, depth, bins), parallelism, folder
    )
    cut = depth_accuracies(test, [path for _, _, path in scored], shallow)
    rows = [(s["trees"], deepest, s["bins"], accuracy) for s, accuracy, _ in scored]
    rows += [(s["trees"], depth, s["bins"], cut.get((path, depth))) for s, _, path in scored for depth in shallow]
    train.unpersist()
    test.unpersist()
    remove_path(spark, folder)
    return spark.createDataFrame(rows, "trees int, depth int, bins int, accuracy double")


def _stored_predictions(scored: DataFrame, folder: str) -> DataFrame:
    """Store predictions as a table, which keeps every id as it is, and as ``id,prediction`` lines."""
    scored.write.mode("overwrite").parquet(folder + "/scored")
    stored = scored.sparkSession.read.parquet(folder + "/scored")
    sink_delimited(stored, folder + "/predictions", sep=",")
    return stored


def predict_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model trained on all labelled records scores every new record; written as id,prediction lines."""
    folder = run_path(spark, "predict_records")
    train = example_vectors(_records(spark, data_dir))
    model = md.gbt(30, 2, 0.1, 32).fit(train)
    new = example_vectors(_records(spark, data_dir, "checklists_new"), unknown="zero")
    scored = md.predictions(model, new, ["id"])
    return _stored_predictions(scored, folder)


def _clustered(records: DataFrame, new_records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with the ``cluster`` of their location, by a model fitted on ``records`` and saved at ``path``."""
    md.save_model(geo.geo_cluster(ob.geo_points(records), 100, 15), path)
    model = md.load_model(KMeansModel, path)
    lat, lon = ob.decode(ob.field(ob.LAT_POSITION)), ob.decode(ob.field(ob.LON_POSITION))
    return geo.assign_with_model(model, records, lat, lon), geo.assign_with_model(model, new_records, lat, lon)


def tuned_classify(spark: SparkSession, data_dir: str, tune: bool = True, seed: int = 17) -> DataFrame:
    """Tune boosted trees on a holdout split and score the new records with the most accurate model.

    Six settings are drawn and scored (earliest draw on ties, no refit); without ``tune`` a single model with 30
    rounds of depth 2 takes their place.  Writes the location clusters, every trial's model, a report of all trials
    and headerless ``id,prediction`` lines.
    """
    folder = run_path(spark, "tuned_classify")
    records = _stored_records(spark, data_dir, "tuned_classify")
    new_records = _records(spark, data_dir, "checklists_new")
    records, new_records = _clustered(records, new_records, folder + "/geo_model")
    train, test = store_examples(md.to_vectors(encoded_records(records, "drop", "cluster")), folder + "/examples")
    settings = sel.draw_grid(RANDOM_GRID, 6, seed) if tune else [{"bins": 32, "depth": 2, "rounds": 30}]
    scored = sel.score_settings(train, test, settings, _boosted_trees, len(settings), folder)
    best = sel.best_of(scored)
    trials = [{**s, "accuracy": accuracy, "best": i == best} for i, (s, accuracy, _) in enumerate(scored)]
    sink_report(spark, {"trials": trials}, folder + "/report")
    model = md.load_model(GBTClassificationModel, scored[best][2])
    vectors = md.to_vectors(encoded_records(new_records, "zero", "cluster"))
    return _stored_predictions(md.predictions(model, vectors, ["id"]), folder)


def classify_job(
    spark: SparkSession,
    labelled_lines: DataFrame,
    new_lines: DataFrame,
    out_dir: str,
    algo: str = "gbt",
    use_geo: bool = True,
    parallelism: int = 5,
) -> DataFrame:
    """Cluster locations, encode, five-fold validate, keep the best fold's model, score the new records.

    Writes the clustering model, every fold's model, the fold summary (with
    mean and sample standard deviation), headerless ``id,prediction`` lines
    and a report with stage times.
    """
    if algo not in ("gbt", "forest"):
        raise ValueError("algo must be 'gbt' or 'forest'")
    times = {}
    t0 = time.perf_counter()
    # Parse both tables once; clustering, encoding and scoring read the stored records.
    ob.observation_rows(labelled_lines).write.mode("overwrite").parquet(out_dir + "/records")
    ob.observation_rows(new_lines).write.mode("overwrite").parquet(out_dir + "/new_records")
    records = spark.read.parquet(out_dir + "/records")
    new_records = spark.read.parquet(out_dir + "/new_records")
    times["parse"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    cluster_col = "cluster" if use_geo else None
    if use_geo:
        records, new_records = _clustered(records, new_records, out_dir + "/geo_model")
    times["cluster"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    examples = _fold_examples(records, cluster_col)
    examples.write.mode("overwrite").parquet(out_dir + "/examples")
    stored = spark.read.parquet(out_dir + "/examples")
    times["encode"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    make = (lambda: md.gbt(10, 2, 0.1, 32)) if algo == "gbt" else (lambda: md.forest(100, 25, 64))
    results, best = sel.cross_validate(stored, make, FOLDS, out_dir + "/folds", parallelism)
    times["validate"] = time.perf_counter() - t0
    scores = spark.createDataFrame([(r.fold, r.accuracy) for r in results], "fold int, score double")
    ev.cv_summary(scores).write.mode("overwrite").json(out_dir + "/cv_summary")
    t0 = time.perf_counter()
    cls = GBTClassificationModel if algo == "gbt" else RandomForestClassificationModel
    chosen = md.load_model(cls, results[best].path)
    new_vectors = md.to_vectors(encoded_records(new_records, "zero", cluster_col))
    scored = md.predictions(chosen, new_vectors, ["id"])
    predictions = _stored_predictions(scored, out_dir)
    times["score"] = time.perf_counter() - t0
    sink_report(
        spark,
        {
            "algo": algo,
            "folds": [{"fold": r.fold, "rows": r.rows, "accuracy": r.accuracy} for r in results],
            "best_fold": results[best].fold,
            "seconds": times,
        },
        out_dir + "/report",
    )
    return predictions


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole train-and-score job with boosted trees and location clusters."""
    return classify_job(
        spark, _lines(spark, data_dir), _lines(spark, data_dir, "checklists_new"), run_path(spark, "classify")
    )


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment: 1% hash sample, 70/30 split, 100-tree forest; (id, label, prediction) of the test part."""
    folder = run_path(spark, "forest_holdout")
    sample = ob.sample_records(_records(spark, data_dir), 0.01, 0)
    sample.write.mode("overwrite").parquet(folder + "/sample")
    records = spark.read.parquet(folder + "/sample")
    train, test = store_examples(example_vectors(records, unknown="zero"), folder + "/examples")
    out = md.predictions(md.forest(100, 25, 64).fit(train), test, ["id", "label"])
    out.write.mode("overwrite").parquet(folder + "/predictions")
    stored = spark.read.parquet(folder + "/predictions")
    row = ev.eval_accuracy(stored).first()
    sink_report(spark, {"rows": row["rows"], "accuracy": row["accuracy"]}, folder + "/report")
    return stored


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(metric, item, value) of a run: fold scores with mean and spread, tuning trials, cheapest unit, stage times."""
    rows, times = [], []

    def stage(name: str, query) -> list:
        t0 = time.perf_counter()
        found = query(spark, data_dir).collect()
        times.append(("stage_seconds", name, time.perf_counter() - t0))
        return found

    folds = stage("cross_validate", cross_validate)
    rows += [("fold_score", str(r["fold"]), r["accuracy"]) for r in folds]
    scores = [r["accuracy"] for r in folds if r["accuracy"] is not None]
    rows.append(("fold_mean", "all", statistics.mean(scores) if scores else None))
    rows.append(("fold_stddev", "all", statistics.stdev(scores) if len(scores) > 1 else None))
    for r in stage("random_search", random_search):
        rows.append(("trial_score", f"bins={r['bins']} depth={r['depth']} rounds={r['rounds']}", r["accuracy"]))
    for r in stage("cheapest_unit", cheapest_unit):
        rows.append(("cheapest_unit", f"{r['player_id']} {r['team_id']} {r['year']}", r["ratio"]))
    report = spark.createDataFrame(rows + times, "metric string, item string, value double")
    report.coalesce(1).write.mode("overwrite").json(run_path(spark, "run_report") + "/report")
    return report
