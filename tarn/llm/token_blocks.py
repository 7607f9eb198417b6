"""Token ids in compact binary files: blocks that are coded, checksummed and read independently.

A block holds whole documents.  Its ids are laid out in lanes that are coded side by side, so that one NumPy
call serves every lane.  All lanes share one adaptive model, which starts afresh in each block: the last two ids
and the last id each predict one next id, and the overall id counts cover the rest.  How far each prediction is
trusted is learned from how often predictions of that record came true.  The mixed probabilities drive an
arithmetic (range) coder with 64-bit state and 16-bit output words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.taskcontext import TaskContext

from tarn.llm.byte_text import slices
from tarn.llm.token_ids import encode, vocabulary
from tarn.session import run_path
from tarn.sources.tables import read_table

_STEPS = 256
_BLOCK_IDS = 1 << 20
_SHARES = 1024
_TOTAL_BITS = 24
_TOP, _LEAST = np.uint64(1 << 48), np.uint64(1 << 40)
_W16, _W48 = np.uint64(16), np.uint64(48)


class _Mixer:
    """Predictions for the next id of every lane, from what all lanes have seen so far in the block."""

    def __init__(self, ids: int, lanes: int, size: int):
        self.gain = min(24, ((1 << _TOTAL_BITS) - size) // max(1, ids))
        self.counts = np.ones(size, np.int64)
        self.below = np.zeros(size + 1, np.int64)
        self.guess = [np.zeros(size, np.int32), np.zeros(1 << 18, np.int32)]
        self.trust = [np.zeros(size, np.int8), np.zeros(1 << 18, np.int8)]
        self.came_true = np.ones((128, 3), np.int64)
        self.edges = np.tile(np.array([0, 0, 0, _SHARES]), 128)  # for each record: the two guesses, then all other ids
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self._sum()

    def _sum(self) -> None:
        np.cumsum(self.counts, out=self.below[1:])
        self.total = int(self.below[-1])

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The guesses of order two and one; ``edges`` has the ends of their shares of the coding interval."""
        self.slots = [self.last, (self.last * 0x9E3779B1 + self.before * 0x85EBCA6B) >> 7 & 0x3FFFF]
        self.guessed = one, two = [x[slot] for x, slot in zip(self.guess, self.slots)]
        self.sure = [x[slot] for x, slot in zip(self.trust, self.slots)]
        self.record = (self.sure[1] * 8 + self.sure[0] + (one == two) * np.int8(64)).astype(np.int64)  # at most 127
        shares = 1 + self.came_true[:, :2] * (_SHARES - 3) // self.came_true.sum(1)[:, None]
        np.cumsum(shares, axis=1, out=self.edges.reshape(128, 4)[:, 1:3])
        return two, one

    def interval(self, ids: np.ndarray, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's part of the coding interval."""
        place, rare = self.record * 4 + outcome, outcome == 2
        begin = self.edges[place]
        share = self.edges[place + 1] - begin
        start = begin * self.total + self.below[ids] * (share * rare)
        share *= self.total + (self.counts[ids] - self.total) * rare
        return start.view(np.uint64), share.view(np.uint64)

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        """``outcome``: 0 and 1 where the guess of order two or one was right, else 2."""
        self.came_true += np.bincount(self.record * 3 + outcome, minlength=384).reshape(128, 3)
        for slot, guess, trust, guessed, sure in zip(self.slots, self.guess, self.trust, self.guessed, self.sure):
            right = guessed == ids
            new = np.flatnonzero(~right & (sure == 0))
            guess[slot[new]] = ids[new]
            trust[slot] = np.minimum(np.maximum(sure + right.view(np.int8) * np.int8(2) - np.int8(1), 0), 7)
        np.add.at(self.counts, ids, self.gain)
        self._sum()
        self.before, self.last = self.last, ids


def _settle(low: np.ndarray, width: np.ndarray) -> Iterator[np.ndarray]:
    """Shift out leading words that can no longer change; yields the lanes concerned before each shift."""
    lanes, a, w = None, low, width
    while len(a):
        same = (a ^ (a + w)) < _TOP
        moving = np.flatnonzero(same | (w < _LEAST))
        lanes = moving if lanes is None else lanes[moving]
        a, w, same = a[moving], w[moving], same[moving]
        if len(lanes):
            w = np.where(same, w, (~a + np.uint64(1)) & (_LEAST - np.uint64(1)))
            yield lanes
            a, w = a << _W16, w << _W16
            low[lanes], width[lanes] = a, w


def compress(ids: np.ndarray, size: int) -> bytes:
    """One block of ``ids``, all below ``size``."""
    if not len(ids):
        return struct.pack("<II", 0, 0)
    lanes = -(-len(ids) // _STEPS)
    grid = np.zeros(lanes * _STEPS, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, _STEPS).T)
    mixer = _Mixer(len(ids), lanes, size)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    # Lanes are about equally far on, so their current words lie side by side.
    words, used = np.zeros((3 * _STEPS + 4, lanes), "<u2"), np.zeros(lanes, np.int64)
    for now in grid:
        two, one = mixer.predict()
        outcome = ((now != two) * (np.int8(1) + (now != one))).astype(np.int64)
        start, share = mixer.interval(now, outcome)
        unit = width // np.uint64(_SHARES * mixer.total)
        low += unit * start
        width = unit * share
        for moved in _settle(low, width):
            words[used[moved], moved] = low[moved] >> _W48
            used[moved] += 1
        mixer.learn(now, outcome)
    last = low + (_LEAST - np.uint64(1)) & ~(_LEAST - np.uint64(1))
    for shift in (48, 32):
        words[used, np.arange(lanes)] = (last >> np.uint64(shift)) & np.uint64(0xFFFF)
        used += 1
    data = words.T[np.arange(len(words)) < used[:, None]]
    return struct.pack("<II", len(ids), size) + used.astype("<u2").tobytes() + data.tobytes()


def expand(block: bytes) -> np.ndarray:
    """The ids of a block made by :func:`compress`."""
    n, size = struct.unpack_from("<II", block)
    lanes = -(-n // _STEPS)
    if not n:
        return np.zeros(0, np.int64)
    used = np.frombuffer(block, "<u2", lanes, 8).astype(np.int64)
    words = np.zeros((int(used.max()) + 3 * _STEPS, lanes), "<u2")
    words.T[np.arange(len(words)) < used[:, None]] = np.frombuffer(block, "<u2", offset=8 + 2 * lanes)
    mixer = _Mixer(n, lanes, size)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    code, at = np.zeros(lanes, np.uint64), np.full(lanes, 4, np.int64)
    for k in range(4):
        code = code << _W16 | words[k]
    grid = np.empty((_STEPS, lanes), np.int64)
    for k in range(_STEPS):
        two, one = mixer.predict()
        end2, end1 = (mixer.edges[mixer.record * 4 + k] for k in (1, 2))
        unit = width // np.uint64(_SHARES * mixer.total)
        value = ((code - low) // unit).view(np.int64)
        outcome = (value >= end2 * mixer.total) * np.int64(1) + (value >= end1 * mixer.total)
        now = one + (two - one) * (outcome == 0).astype(np.int64)
        rare = np.flatnonzero(outcome == 2)
        end = end1[rare]
        below = (value[rare] - end * mixer.total) // (_SHARES - end)
        order = np.argsort(below)  # the search is faster for sorted values
        now[rare[order]] = np.minimum(np.searchsorted(mixer.below, below[order], "right") - 1, size - 1)
        start, share = mixer.interval(now, outcome)
        low += unit * start
        width = unit * share
        for moved in _settle(low, width):
            code[moved] = code[moved] << _W16 | words[at[moved], moved]
            at[moved] += 1
        mixer.learn(now, outcome)
        grid[k] = now
    return grid.T.reshape(-1)[:n]


def write_token_files(docs: DataFrame, path: str, words: Broadcast, size: int = 49408, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``; null text: empty) to a new folder of block files.

    Documents lie in ascending ``doc_id`` order (nulls first, equal ids by text), each closed by ``end_id``.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple] = []
        rows = 0

        def block() -> pa.RecordBatch:
            nonlocal number, before, rows
            data = b"".join(x for _, x in held)
            payload = compress(np.frombuffer(data, "<u4"), size)
            row = {
                "part": part, "block": number, "ids_before": before, "doc_ids": [d for d, _ in held],
                "lengths": [len(x) // 4 for _, x in held], "payload": payload, "checksum": zlib.crc32(payload),
            }
            number, before, rows = number + 1, before + len(data) // 4, 0
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(start, len(texts)).to_pylist()
                start += len(texts)
                for doc_id, data in zip(ids, encode(texts, words)):
                    held.append((doc_id, data + struct.pack("<I", end_id)))
                    rows += len(held[-1][1]) // 4
                    if rows >= _BLOCK_IDS:
                        yield block()
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, _BLOCKS_SQL).write.parquet(path)


_BLOCKS_SQL = (
    "part int, block int, ids_before long, doc_ids array<long>, lengths array<int>, payload binary, checksum long"
)
_BLOCKS = pa.schema(
    [
        ("part", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())), ("payload", pa.binary()), ("checksum", pa.int64()),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit).

    Raises if a block differs from its checksum.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["payload"]) != row["checksum"]:
                    raise ValueError(f"block {row['part']}/{row['block']} is damaged")
                data = expand(row["payload"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["ids_before"], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "ids"],
                )

    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))  # a row for each file
    found = stored.mapInArrow(documents, "part int, doc_id long, start long, ids binary")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` to block files, read them back and return each document's digest."""
    path = run_path(spark, "token-blocks")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary(spark))
    back = read_token_files(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return back.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
