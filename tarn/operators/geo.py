"""Location clustering: nearest given centre, clustering cost and k-means fitting."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grid_centres(rows: int = 10, cols: int = 10) -> list[tuple[float, float]]:
    """Centres c = 0..rows*cols-1 at lat 25 + 2.5 floor(c / cols), lon -125 + 6 (c mod cols)."""
    return [(25.0 + 2.5 * (c // cols), -125.0 + 6.0 * (c % cols)) for c in range(rows * cols)]


def nearest_centre(lat: Column, lon: Column, centres: list[tuple[float, float]]) -> Column:
    """struct(dist2, cluster) of the nearest centre, ties to the smaller index.

    The centres are a constant array, so this stays a per-row expression.
    """
    table = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in centres])
    scored = F.transform(
        table,
        lambda c, i: F.struct(
            (F.pow(lat - c["lat"], 2) + F.pow(lon - c["lon"], 2)).alias("dist2"), i.cast("int").alias("cluster")
        ),
    )
    return F.array_min(scored)


def geo_assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """(id, cluster, dist2) for each located point."""
    best = nearest_centre(F.col("lat"), F.col("lon"), centres)
    return points.select("id", best["cluster"].alias("cluster"), best["dist2"].alias("dist2"))


def cluster_cost(assigned: DataFrame) -> DataFrame:
    """(points, cost): number of points and the sum of squared distances to their centres."""
    return assigned.agg(F.count("*").alias("points"), F.coalesce(F.sum("dist2"), F.lit(0.0)).alias("cost"))


def geo_cluster(points: DataFrame, k: int = 100, iterations: int = 15, seed: int = 7) -> KMeansModel:
    """Euclidean k-means on (lat, lon) with k-means|| initialisation."""
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="geo").transform(points)
    return KMeans(k=k, maxIter=iterations, seed=seed, featuresCol="geo", predictionCol="cluster").fit(vec)


def assign_with_model(model: KMeansModel, df: DataFrame, lat: Column, lon: Column) -> DataFrame:
    """Add ``cluster``: the model's cluster for rows whose coordinates are both known, else null."""
    located = df.withColumn("_lat", lat).withColumn("_lon", lon)
    known = located.filter(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    unknown = located.filter(F.col("_lat").isNull() | F.col("_lon").isNull()).withColumn("cluster", F.lit(None).cast("int"))
    vec = VectorAssembler(inputCols=["_lat", "_lon"], outputCol="geo").transform(known)
    scored = model.transform(vec).drop("geo").withColumn("cluster", F.col("cluster").cast("int"))
    return scored.unionByName(unknown).drop("_lat", "_lon")


def centres_table(spark, model: KMeansModel) -> DataFrame:
    """(cluster, lat, lon) of a fitted model; k rows."""
    rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, lat double, lon double")
