"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every fingerprint is embedded as the number of set bits in each two-bit segment.  A changed bit moves one of
these 32 counts by one, so the Manhattan distance of two embeddings never exceeds the number of differing bits.
Within ``max_bits`` the embeddings agree on whole blocks of segments; these blocks are the grid cells of the
range join.  Pairs in a cell are first held to the Manhattan bound and then to the exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.byte_text import slices
from tarn.llm.components import connected_components
from tarn.session import run_path
from tarn.sources.tables import read_table

_LOW = np.uint64(0x5555555555555555)
_PAIRS_HELD = 1 << 22


def simhash(text: bytes, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of all lower-cased word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of each whole text as a long; 0 for null texts and texts without a word."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(
            [simhash((x or "").encode(), shingle_words) for part in slices(column) for x in part.to_pylist()],
            pa.int64(),
        )

    return hashed(text)


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The embedding: each two-bit segment holds its count in unary, so differing bits are the Manhattan distance."""
    high = (prints >> np.uint64(1)) & _LOW
    return ((high | prints) & _LOW) | ((high & prints & _LOW) << np.uint64(1))


def cell_masks(max_bits: int, shared_blocks: int = 2) -> list[int]:
    """One mask for each choice of blocks that fingerprints within ``max_bits`` may agree on."""
    blocks = np.array_split(np.arange(32), max_bits + shared_blocks)
    bits = [sum(3 << (2 * int(k)) for k in block) for block in blocks]
    return [sum(chosen) for chosen in combinations(bits, shared_blocks)]


def _joined_within(ends: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one group; group members are neighbours, ``ends`` holds each one's group end.

    All pairs of a group are compared, but what comes back is one link from each fingerprint to the first of
    those that it hangs together with, so the links never outnumber the fingerprints.
    """
    counts = segment_counts(prints)
    first = np.arange(len(prints))
    left, right, held = [], [], 0

    def merge() -> None:
        a, b = np.concatenate(left), np.concatenate(right)
        while (open_ := first[a] != first[b]).any():
            a, b = a[open_], b[open_]
            least = np.minimum(first[a], first[b])
            for side in (first[a], first[b]):
                np.minimum.at(first, side, least)
            while (first != first[first]).any():
                first[:] = first[first]

    active, step = np.arange(len(prints)), 1
    while len(active := active[active + step < ends[active]]):
        near = active[np.bitwise_count(counts[active] ^ counts[active + step]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            left.append(near)
            right.append(near + step)
            held += len(near)
        if held > _PAIRS_HELD:
            merge()
            left, right, held = [], [], 0
        step += 1
    if held:
        merge()
    tied = np.flatnonzero(first != np.arange(len(prints)))
    return prints[tied], prints[first[tied]]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, cell_rows: int = 4000) -> DataFrame:
    """Links ``(a, b)`` that hold together all distinct values of ``fingerprint`` within ``max_bits``.

    A cell of more than ``cell_rows`` fingerprints is dealt into parts of about half that size, and every two
    parts meet in a group of their own.  So no pair is missed and no group outgrows a task.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in cell_masks(max_bits)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = segment_counts(batch.column(0).to_numpy().view(np.uint64)).view(np.int64)
            for k, mask in enumerate(masks):
                choice = pa.array(np.full(len(counts), k, np.int8))
                yield pa.RecordBatch.from_arrays(
                    [choice, pa.array(counts & np.int64(mask)), batch.column(0)], ["choice", "cell", "fingerprint"]
                )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, rows = [], 0

        def links(table: pa.Table) -> pa.RecordBatch:
            a, b = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
            if table.num_rows:
                new = _group_starts(table)
                ends = np.append(new[1:], table.num_rows)[np.searchsorted(new, np.arange(table.num_rows), "right") - 1]
                a, b = _joined_within(ends, table["fingerprint"].to_numpy().view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            kept.append(batch)
            rows += batch.num_rows
            if rows >= 1 << 19:
                table = pa.Table.from_batches(kept)
                whole = int(_group_starts(table)[-1])  # the last group may go on
                yield links(table.slice(0, whole))
                kept, rows = table.slice(whole).to_batches(), table.num_rows - whole
        if kept:
            yield links(pa.Table.from_batches(kept))

    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    placed = distinct.mapInArrow(place, "choice byte, cell long, fingerprint long")
    sizes = placed.groupBy("choice", "cell").count().where(F.col("count") > cell_rows)
    parts = sizes.select("choice", "cell", F.ceil(2 * F.col("count") / cell_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != own),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    keys = ["choice", "cell", "meeting"]
    grouped = placed.join(parts, ["choice", "cell"], "left").select(
        "choice", "cell", F.explode(F.coalesce(met, F.array(F.lit(-1)))).alias("meeting"), "fingerprint"
    )
    return grouped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def _group_starts(table: pa.Table) -> np.ndarray:
    """Row numbers at which a new group begins."""
    new = np.ones(table.num_rows, bool)
    columns = [table[k].to_numpy() for k in ("choice", "cell", "meeting")]
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def near_duplicate_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` and ``root`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits`` differing bits, and
    ``root`` the smallest fingerprint there.
    Texts without words share fingerprint 0 and link like any other.  Repeated rows give repeated results; a
    null ``doc_id`` takes part but never names a component, unless no row there has an id.
    """
    spark = docs.sparkSession
    folder = run_path(spark, "fingerprints")
    docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    roots = connected_components(fingerprint_links(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = least.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    root = F.coalesce("root", "fingerprint")
    names = named.groupBy(root.alias("root")).agg(F.min("least").alias("component_id"))
    tied = roots.join(names, "root").select(F.col("node").alias("fingerprint"), "component_id", "root")
    alone = least.join(roots, least["fingerprint"] == roots["node"], "left_anti")
    labels = tied.union(alone.select("fingerprint", F.col("least").alias("component_id"), "fingerprint"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def keep_representatives(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, null ids first."""
    groups = near_duplicate_components(docs, shingle_words, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first")).select("first.*")
    named = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    rows = docs.select(F.struct("*").alias("row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"), named)
    kept = rows.join(first.select("fingerprint", named), ["id", "fingerprint"], "left_semi")
    return kept.dropDuplicates(["id", "fingerprint"]).select("row.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicate_components(read_table(spark, folder, "documents")).drop("root")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
