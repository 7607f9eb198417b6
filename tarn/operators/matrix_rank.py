"""PageRank as sparse matrix-vector power iteration on numeric vertex ids.

The transition matrix holds one cell per edge, M[dst, src] = 1/out-degree(src);
each round is ``y = M r`` (the flat join-and-sum of ``matrix.matrix_vector``)
plus the teleport and the dangling mass, r' = (1-d)/N + d (y + m/N), which is
formula A.  Rounds are written to the shared folder to cut lineage; the
dangling mass of the next round is one aggregate over the stored round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.matrix import matrix_vector
from tarn.session import remove_path


def transition_cells(edges_ids: DataFrame) -> DataFrame:
    """(i, j, v) cells with i = target id, j = source id, v = 1/out-degree(source)."""
    degree = edges_ids.groupBy("src").agg(F.count("*").alias("deg"))
    return edges_ids.join(degree, "src").select(
        F.col("dst").alias("i"), F.col("src").alias("j"), (F.lit(1.0) / F.col("deg")).alias("v")
    )


def power_iteration(
    cells: DataFrame,
    vertices: DataFrame,
    folder: str,
    damping: float = 0.85,
    iterations: int = 10,
) -> DataFrame:
    """Ranks (vid, rank) after ``iterations`` rounds; ``vertices`` is (vid, dangling)."""
    spark = cells.sparkSession
    p = int(spark.conf.get("spark.sql.shuffle.partitions"))
    m_cells = cells.repartition(p, "j").persist(StorageLevel.MEMORY_AND_DISK)
    v = vertices.select("vid", "dangling").repartition(p, "vid").persist(StorageLevel.MEMORY_AND_DISK)
    n = v.count()
    if n == 0:
        return spark.createDataFrame([], "vid bigint, rank double")
    current = v.select("vid", F.lit(1.0 / n).alias("rank"), "dangling")
    m = current.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))).first()[0] or 0.0
    written: list[str] = []
    for t in range(1, iterations + 1):
        y = matrix_vector(m_cells, current.select(F.col("vid").alias("j"), F.col("rank").alias("v")))
        joined = v.join(y.withColumnRenamed("i", "vid"), "vid", "left")
        rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("v"), F.lit(0.0)) + F.lit(m / n))
        path = f"{folder}/round-{t:04d}"
        joined.select("vid", rank.alias("rank"), "dangling").write.mode("overwrite").parquet(path)
        current = spark.read.schema("vid bigint, rank double, dangling boolean").parquet(path)
        m = current.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))).first()[0] or 0.0
        written.append(path)
        if len(written) > 2:
            remove_path(spark, written.pop(0))
    m_cells.unpersist()
    v.unpersist()
    return current.select("vid", "rank")


def name_top(ranks: DataFrame, dictionary: DataFrame, k: int = 100) -> DataFrame:
    """Top k of (vid, rank) by rank rounded to 9 decimals, ties to the smaller name, with names.

    Only ids whose rounded rank reaches the k-th value are joined to the
    dictionary, so the naming join sees k rows plus ties.
    """
    from tarn.operators.ranking import top_k

    key = F.round("rank", 9)
    kth = ranks.select(key.alias("key")).orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]
    if kth is None:
        return top_k(ranks.join(dictionary, "vid").select("vertex", "rank"), k)
    candidates = ranks.filter(key >= F.lit(kth))
    return top_k(candidates.join(dictionary, "vid").select("vertex", "rank"), k)
