"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut in three at two places between its units (runs of ASCII letters, and every other code point alone).
The places come from hashes of the document's id, so every run cuts alike.  They are found through an indexable
skip list: its lowest lane holds short runs of bytes, each with the number of units and of code points that start
in it, and every lane above sums sixteen nodes of the one below.  A search goes right while the summed units stay
within the rank sought, then down, and counts single units only in the last run.

Null texts count as empty.  Empty texts, and texts that contain a mark, stay as they are.  Each row is handled by
itself: repeated rows give repeated results, and a null id draws its own places.  Long texts are cut whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarn.llm.byte_text import buffer, slices
from tarn.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_RUN, _FAN = 64, 16


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes open a unit: all that open a code point, but for letters that follow a letter of the same text."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    joined = np.zeros(len(data), bool)
    joined[1:] = letter[1:] & letter[:-1]
    joined[offsets[offsets < len(data)]] = False
    return point_starts(data) & ~joined


def point_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes open a code point of UTF-8."""
    return (data & 0xC0) != 0x80


class SkipList:
    """Lanes over one text, from flags that tell where its units and code points start."""

    def __init__(self, units: np.ndarray, points: np.ndarray):
        self.flags = np.stack([units, points])
        widths = self.flags.astype(np.int64)
        self.lanes = []
        for fan in (_RUN, *[_FAN] * 16):
            if widths.shape[1]:
                widths = np.add.reduceat(widths, np.arange(0, widths.shape[1], fan), axis=1)
            self.lanes.append(widths.T.tolist())
            if widths.shape[1] <= _FAN:
                break
        self.units = int(widths[0].sum())

    def points_before(self, rank: int) -> int:
        """The number of code points before unit ``rank``; all of them if there are only ``rank`` units."""
        node = units = points = 0
        for lane in reversed(self.lanes):
            node *= _FAN
            while node < len(lane) and units + lane[node][0] <= rank:
                units += lane[node][0]
                points += lane[node][1]
                node += 1
        if node >= len(self.lanes[0]):
            return points
        run = self.flags[:, node * _RUN : (node + 1) * _RUN]
        return points + int(run[1, : np.flatnonzero(run[0])[rank - units]].sum())


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("units", "first", "second")]))
def cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """The units of each text, and the code points before its two cuts.

    Each cut follows as many units as its number leaves when divided by one more than the text's units.
    """
    found, row = [], 0
    draws = list(zip(one.to_pylist(), other.to_pylist()))
    for part in slices(texts):
        data, offsets = buffer(part)
        units, points = unit_starts(data, offsets), point_starts(data)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            index = SkipList(units[start:end], points[start:end])
            ranks = sorted(x % (index.units + 1) for x in draws[row])
            found.append((index.units, *map(index.points_before, ranks)))
            row += 1
    columns = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "first", "second"])


def fill_in_middle(docs: DataFrame, plain: int = 10, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``text``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``plain`` percent of the texts stay whole.  Of the others, ``suffix_first`` percent open with the suffix
    (``spm``), the rest with the prefix (``psm``); the middle is always last.  ``n`` counts units.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.array(*[F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    placed = texts.select("doc_id", "text", drawn.alias("draw")).withColumn(
        "cut", cuts("text", F.get("draw", 0), F.get("draw", 1))
    )
    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (F.get("draw", 2) % 100 >= 100 - plain), "plain")
        .when(F.get("draw", 3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    one = F.lit(1).cast("long")
    parts = {
        "prefix": F.concat(F.lit(PREFIX), text.substr(one, first)),
        "middle": F.concat(F.lit(MIDDLE), text.substr(first + 1, second - first)),
        "suffix": F.concat(F.lit(SUFFIX), text.substr(second + 1, F.length(text).cast("long"))),
    }
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(parts["prefix"], parts["suffix"], parts["middle"]))
        .otherwise(F.concat(parts["suffix"], parts["prefix"], parts["middle"]))
    )
    moved = F.col("form") != "plain"
    return placed.withColumn("form", form).select(
        "doc_id",
        "text",
        F.col("cut.units").alias("n"),
        "form",
        F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second - first).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged.  No mark can arise across a cut, as none ends as another begins."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == "psm", F.array(*map(F.lit, (1, 3, 2)))).otherwise(F.array(*map(F.lit, (2, 3, 1))))
    return F.when(form == "plain", output).otherwise(F.array_join(F.transform(order, lambda k: F.get(parts, k)), ""))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Where each of ``documents`` was cut, with digests of the rearranged text and of the one rebuilt from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
