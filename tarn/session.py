"""Session settings and the shared work folder.

Jobs that cut lineage or write side tables do so under one shared folder: the
one the session names in ``spark.checkpoint.dir``.  On a cluster that folder
must be set (it has to be visible to every executor); in local mode, when it is
unset, a fresh private folder is created for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "tarn",
    checkpoint_dir: str | None = None,
    max_partition_bytes: str = "128m",
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions; Arrow batches stay small because page records can be large.
    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the shared work folder;
    ``max_partition_bytes`` sizes the input splits of file scans.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or a private one in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _LOCAL_ROOT:
        return _LOCAL_ROOT[key]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tarn-")
    sc.setCheckpointDir(root + "/rdd")
    _LOCAL_ROOT[key] = root
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_root(spark), "tarn", *parts])


def run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return shared_path(spark, "runs", job, uuid.uuid4().hex[:12])


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (any Hadoop file system)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
