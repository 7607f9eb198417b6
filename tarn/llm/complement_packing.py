"""Packing of tokenised documents into fixed-length training sequences with little padding.

Only the number of pieces of each length matters for the plan, so it is made from a histogram with at most
one row for each length.  The longest pieces open sequences; an index of available lengths finds one, two or
three that fill a gap exactly, as often as their counts allow.  Where none does, the longest that fits goes in.
The plan then reaches the pieces as ranges of their ranks among pieces of equal length.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.taskcontext import TaskContext

from tarn.llm.byte_text import slices
from tarn.llm.token_ids import encode, forget_words, vocabulary
from tarn.session import run_path
from tarn.sources.tables import read_table


def exact_fill(available: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, or nothing; ``available[k]`` counts length k."""
    if available[gap]:
        return [gap]

    def pair(total: int, left: np.ndarray) -> list[int]:
        half = np.arange(total // 2, total)
        fits = (left[half] > 0) & (left[total - half] > (half * 2 == total))
        return [int(half[fits][-1]), total - int(half[fits][-1])] if fits.any() else []

    if found := pair(gap, available):
        return found
    for longest in np.flatnonzero(available[:gap])[::-1].tolist():
        if 3 * longest < gap:
            break
        left = available.copy()
        left[longest] -= 1
        if found := pair(gap - longest, left):
            return [longest, *found]
    return []


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Rows ``(length, first rank, first sequence, offset)`` for ``counts`` pieces of each length.

    From ``first rank`` on, up to the next row of that length, successive pieces go to successive sequences at
    ``offset``.
    """
    available = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        available[length] = n
    used, rows, sequence = Counter(), [], 0
    while len(lengths := np.flatnonzero(available)):
        left, chosen, gap = available.copy(), [], capacity
        take = [int(lengths[-1])]
        while take:
            chosen += take
            for length in take:
                left[length] -= 1
                gap -= length
            take = exact_fill(left, gap) if gap else []
            if gap and not take and len(fitting := np.flatnonzero(left[: gap + 1])):
                take = [int(fitting[-1])]
        times = min(int(available[length]) // n for length, n in Counter(chosen).items())
        offset = 0
        for length in chosen:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            available[length] -= times
            offset += length
        sequence += times
    return rows


def pack(
    docs: DataFrame,
    words: Broadcast,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = False,
    free_workers: bool = False,
) -> DataFrame:
    """Places every document of ``docs`` (``doc_id``, ``text``; null text: empty) in sequences of ``capacity``.

    A document is its token ids and then ``end_id``.  Longer ones are cut into pieces of ``capacity``.  One row
    for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, with ``keep_ids``,
    ``ids`` (little-endian unsigned 32-bit).  With ``free_workers`` each task gives up its table of known words, which
    costs time but leaves the memory to other work of the same session.  Equal rows of ``docs`` are packed each for itself.
    """
    spark = docs.sparkSession
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    schema += ", ids binary" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            first = 0
            for texts in slices(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                first += len(texts)
                rows = []
                for doc_id, ids in zip(doc_ids, encode(texts, words)):
                    ids += struct.pack("<I", end_id)
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        length = len(part) // 4
                        row = (doc_id, piece, start // 4, length, zlib.crc32(part), task, seen[length])
                        rows.append((*row, part) if keep_ids else row)
                        seen[length] += 1
                names = [x.split()[0] for x in schema.split(", ")]
                types = {"piece": pa.int32(), "task": pa.int32(), "ids": pa.binary()}
                columns = [pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names)
        if free_workers:
            forget_words()

    folder = run_path(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(cut, schema).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    sizes = pieces.groupBy("task", "length").agg((F.max("nth") + 1).alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(packing_plan(counts, capacity)), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(plan)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows, rank = shared.value, rank.to_numpy()
        key = rows[:, 0] << 48 | rows[:, 1]
        at = np.searchsorted(key, length.to_numpy() << 48 | rank, "right") - 1
        sequence = rows[at, 2] + rank - rows[at, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(rows[at, 3])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return placed.select(*kept, *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary(spark))
