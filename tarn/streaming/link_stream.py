"""Incremental link extraction with Structured Streaming.

Dump lines arrive as files (Parquet tables of ``line_id, file, line``, or
plain text).  Each micro-batch is parsed exactly as the batch graph build does;
edges are de-duplicated against all earlier batches by the streaming state
store, keyed by (src, dst), and appended to a Parquet table by the file sink.
Sink and state are both recorded in the checkpoint folder, so a stopped query
resumes where it left off, without losing or repeating an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.operators.pages import page_records, scan_pages
from tarn.session import run_path

DUMP_SCHEMA = "line_id bigint, file string, line string"


def dump_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int = 1, pattern: str | None = None
) -> DataFrame:
    """A stream of dump lines from the files in the folder ``source`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if fmt == "parquet":
        return reader.schema(DUMP_SCHEMA).parquet(source)
    if fmt == "text":
        text = reader.text(source)
        file = F.input_file_name()
        return text.select(
            F.xxhash64(file, F.col("value")).alias("line_id"), file.alias("file"), F.col("value").alias("line")
        )
    raise ValueError("fmt must be 'parquet' or 'text'")


def edge_stream(lines: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges of a stream of dump lines."""
    scanned = scan_pages(page_records(lines))
    edges = scanned.select(F.col("page").alias("src"), F.explode("targets").alias("dst"))
    return edges.dropDuplicates(["src", "dst"])


def start_edge_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Start (or resume) the stream from the folder ``source`` into the Parquet table ``table``."""
    edges = edge_stream(dump_stream(spark, source, fmt, files_per_batch, pattern))
    writer = edges.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def link_edges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over all files of ``dump_lines``, one file or a folder of them; the edge table.

    Each call starts a stream of its own, so the result is that of the table as it is now.  To continue a stream
    as files arrive, keep its folders and use :func:`start_edge_stream`.
    """
    folder = run_path(spark, "link_edges_stream")
    source, name = data_dir.rstrip("/"), "dump_lines.parquet"
    if is_folder(spark, f"{source}/{name}"):
        source, name = f"{source}/{name}", None
    # Many files a batch: they are parsed in parallel, and the state store is loaded and saved once for all of them.
    start_edge_stream(
        spark, source, folder + "/edges", folder + "/checkpoint", files_per_batch=1000, pattern=name
    ).awaitTermination()
    return spark.read.schema("src string, dst string").parquet(folder + "/edges")
