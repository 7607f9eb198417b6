"""Clusters of vectors around centroids, with exact results on whole numbers.

Vectors are ordered along a Hilbert curve through all their components and stored in blocks, each with the smallest
and largest value of every component (a box).  Assigning a block starts from its box: a centroid whose least distance
to the box exceeds another one's largest distance cannot be nearest to any vector inside.  The remaining centroids are
compared with all vectors of the block at once.  The bounds never change a result; how much they save depends on how
far the vectors spread.

Rows whose vector has another length, a null or a value that is not finite are left out.  So are vectors with a
component of 2^18 or more either way, as squared distances would leave 64 bits.  Repeated vectors and
repeated or null ids count as often as they occur.  Fewer vectors than centroids give as many centroids as vectors; an
empty table gives no row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.session import run_path
from tarn.sources.tables import read_table

SCALE = 256
_LARGEST = 1 << 18
_BITS = 4
_BLOCK = 512


def whole_vectors(rows: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``x``: the components of ``embedding`` times 256, rounded down."""
    sound = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double")) < _LARGEST))
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    return rows.where((F.size("embedding") == size) & sound).select(F.col("vec_id").cast("long"), x.alias("x"))


def hilbert_keys(cells: np.ndarray, bits: int = _BITS) -> list[bytes]:
    """The place of each row of ``cells`` (whole numbers below ``2 ** bits``) on a Hilbert curve, as sortable bytes."""
    axes = np.ascontiguousarray(cells.T).astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for k in range(len(axes)):
            on = (axes[k] & bit) != 0
            swap = np.where(on, 0, (axes[0] ^ axes[k]) & low)
            axes[0] ^= np.where(on, low, swap)
            if k:
                axes[k] ^= swap
    np.bitwise_xor.accumulate(axes, out=axes)
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    planes = np.concatenate([(axes >> level) & 1 for level in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def store_blocks(vectors: DataFrame, size: int, path: str) -> DataFrame:
    """Write ``vectors`` (``vec_id``, ``x``) as blocks along the curve and return them: ids, box and components."""
    ends = vectors.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    lowest, width = ends[0] or 0, (ends[1] or 0) - (ends[0] or 0) + 1

    @F.arrow_udf("binary")
    def curve(x: pa.Array) -> pa.Array:
        cells = (x.flatten().to_numpy().reshape(-1, size).astype(np.int64) - lowest) * (1 << _BITS) // width
        return pa.array(hilbert_keys(cells) if len(x) else [], pa.binary())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                part = batch.slice(start, _BLOCK)
                x = part.column("x").flatten().to_numpy().reshape(-1, size).astype("<i4")
                row = {"ids": part.column("vec_id").to_pylist(), "x": x.tobytes()}
                yield pa.RecordBatch.from_pylist([row | {"low": x.min(0).tolist(), "high": x.max(0).tolist()}], _BLOCKS)

    # Ids take part in the order, so that many equal vectors are dealt over several tasks.
    ordered = vectors.withColumn("curve", curve("x")).repartitionByRange("curve", "vec_id")
    ordered = ordered.sortWithinPartitions("curve", "vec_id").select("vec_id", "x")
    ordered.mapInArrow(blocks, "ids array<long>, x binary, low array<int>, high array<int>").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


_BLOCKS = pa.schema(
    [("ids", pa.list_(pa.int64())), ("x", pa.binary()), ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32()))]
)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector in the box, by their least and largest distances."""
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    largest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((least**2).sum(1) <= (largest**2).sum(1).min())


def nearest(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a block, the nearest centroid of each (ties: the smaller number) and their squared distance."""
    x = np.frombuffer(block["x"], "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
    low, high = np.array(block["low"], np.int64), np.array(block["high"], np.int64)
    left = candidates(low, high, centroids)
    # Floating point is exact, and faster, while every sum stays below 2^53.
    exact = np.float64 if max(np.abs(x).max(), np.abs(centroids).max()) < 1 << 20 else np.int64
    a, b = x.astype(exact), centroids[left].astype(exact)
    distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    best = distances.argmin(1)
    return x, left[best], distances[np.arange(len(x)), best].astype(np.int64)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                x, cluster, _ = nearest(block, centroids)
                one = np.arange(k)[:, None] == cluster
                total += one.astype(np.int64) @ np.column_stack([x, np.ones(len(x), np.int64)])
        yield pa.RecordBatch.from_pydict({"cluster": list(range(k)), "sums": total.tolist()})

    parts = blocks.mapInArrow(sums, "cluster long, sums array<long>").select("cluster", F.posexplode("sums"))
    total = np.zeros((k, size + 1), np.int64)
    for row in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():  # k * (size + 1) numbers
        total[row["cluster"], row["pos"]] = row["total"]
    n = total[:, -1:]
    return np.where(n > 0, total[:, :-1] // np.maximum(n, 1), centroids)


def assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                _, cluster, distance = nearest(block, centroids)
                columns = pa.array(block["ids"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)
                yield pa.RecordBatch.from_arrays(list(columns), ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(rows, "vec_id long, cluster int, distance long")


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row["x"] for row in vectors.orderBy(digest, "x").limit(k).collect()], np.int64)


def cluster_vectors(
    rows: DataFrame, folder: str, size: int = 64, k: int = 40, rounds: int = 5, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` of the vectors of ``rows``, and the ``k`` centroids after ``rounds`` moves.

    ``rows`` has ``vec_id`` and ``embedding``; tables between the rounds go to ``folder``, which must be new.
    """
    vectors = whole_vectors(rows, size)
    centroids = first_centroids(vectors, k, seed)
    blocks = store_blocks(vectors, size, folder + "/blocks")
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, size), np.int64)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)
    assigned(blocks, centroids).write.parquet(folder + "/assigned")
    return rows.sparkSession.read.parquet(folder + "/assigned"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with the inertia of its cluster and of all."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), run_path(spark, "hilbert-clusters"))
    inertia = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    clusters = F.broadcast(spark.createDataFrame(about, schema))  # a row for each centroid
    return found.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
