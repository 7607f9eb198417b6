"""Benchmark questions in training documents, also when their numbers, names or units were changed.

Words become a template: numbers, names and units are replaced by typed placeholders, everything else is lower-cased
and freed of outer punctuation.  Documents and benchmark items meet on hashes of eight-word template windows.
A match counts only if the replaced values are consistent: wherever an item repeats a value, the document must
repeat its own.

A capital at the start of a sentence may belong to a name or to any word, and copies may change the case of letters.
So each text is read in three ways: with such words as words, with them as names, and as plain lower-cased words.

Placeholders alone prove nothing, since any table of numbers has them.  So a template window needs three plain words,
and an item is judged by its places with such windows.  An item without any is looked for by its real values.

Items of fewer than eight words are looked for as a whole, in any letter case, with nothing replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.byte_text import buffer, mixed, slices, span_hashes, words
from tarn.sources.tables import read_table

WINDOW = 8
PLAIN_WORDS = 3  # the fewest words of a template window that are not replaced
#: Units of measure and currency that count as placeholders.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg oz lb lbs pound pounds ton tons tonnes ml l "
    "litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years percent % $ € £ dollar dollars euro euros cent cents mph km/h"
)
_DIGIT, _UPPER, _LETTER = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58] = _UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_KEPT = _LETTER | _DIGIT | np.isin(np.arange(256), np.frombuffer(b"%$", np.uint8))
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?:", np.uint8))
_FILTER_BITS = 24
_WHOLE = 3  # the reading of short items


def _hashes(texts: list[str]) -> np.ndarray:
    data, offsets = buffer(pa.array(texts))
    return span_hashes(data, offsets[:-1], offsets[1:])


_UNIT_HASHES = np.sort(_hashes(UNITS.split()))
_PLACEHOLDERS = _hashes(["<number>", "<name>", "<unit>"])


def _letters(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces start: Chinese, Japanese, Thai, Lao, Burmese and Khmer."""
    places = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    lead, second = data[places], data[places + 1]
    thai = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    khmer = (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    return places[(lead >= 0xE3) | thai | khmer]


def _cores(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and texts of all words without outer punctuation, and whether each opens a sentence.

    The last result tells which are more than punctuation.  Characters of scripts without spaces are words.
    """
    starts, ends, text = words(data, offsets)
    letters = _letters(data)
    if len(letters):
        cuts = np.union1d(letters, letters + 3)
        cuts = cuts[~np.isin(cuts, starts) & ~np.isin(cuts, ends)]
        starts, ends = np.union1d(starts, cuts), np.union1d(ends, cuts)
        text = np.searchsorted(offsets, starts, "right") - 1
    opens = np.ones(len(starts), bool)
    opens[1:] = _STOP[data[ends[:-1] - 1]] | (text[1:] != text[:-1])
    places = np.flatnonzero(_KEPT[data])
    first, last = np.searchsorted(places, starts), np.searchsorted(places, ends)
    real = last > first
    starts[real], ends[real] = places[first[real]], places[last[real] - 1] + 1
    return starts, ends, text, opens, real


Reading = tuple[np.ndarray, np.ndarray]


def template(part: pa.Array) -> tuple[list[Reading], np.ndarray, np.ndarray, np.ndarray]:
    """Three readings of all words, the hash of what each says, its text, and whether it is more than punctuation.

    A reading has each word's hash in the template and whether it was replaced.  Names are capitalised words: within
    a sentence in the first reading, anywhere in the second.  The third replaces nothing.
    """
    data, offsets = buffer(part)
    starts, ends, text, opens, real = _cores(data, offsets)
    lower, lower_offsets = buffer(pc.utf8_lower(part))
    value = span_hashes(lower, *_cores(lower, lower_offsets)[:2])
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    capital = _UPPER[data[starts]] & ~_UPPER[data[ends - 1]]
    unit = np.isin(value, _UNIT_HASHES)
    number = digits[ends] > digits[starts]
    readings = [
        (np.select([number, unit, name], _PLACEHOLDERS[[0, 2, 1]], value), number | unit | name)
        for name in (capital & ~opens, capital)
    ]
    return [*readings, (value, np.zeros(len(value), bool))], value, text, real


def _windows(word: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the ascending ``sizes``, the hashes of all windows of so many words."""
    windows = np.zeros(len(word), np.uint64)
    for k in range(min(max(sizes, default=0), len(word))):
        windows = windows[: len(word) - k] * np.uint64(0x9E3779B97F4A7C15) + word[k:]
        if k + 1 in sizes:
            yield k + 1, mixed(windows)


def template_windows(rows: DataFrame, key: str, wanted: Broadcast | None = None) -> DataFrame:
    """``key, text_hash, window, place, slots, reading, words`` for every template window of ``rows``' texts.

    ``slots`` has the hashes of the replaced values, ``words`` the window's length.  Words of punctuation alone are
    left out.  A text of fewer than eight other words has one window instead, with all its words as they are.

    With ``wanted``, a bit table of window hashes and the lengths of such whole texts, only windows that may be in it
    are returned, those that two readings share only once, and windows of those lengths from every place.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in slices(batch.column(2)):
                keys = [batch.column(k).slice(first, len(part)) for k in (0, 1)]
                first += len(part)
                readings, value, text, real = template(part)

                def made(found: np.ndarray, windows: np.ndarray, reading: int, size: int, text: np.ndarray, replaced: np.ndarray) -> pa.RecordBatch:
                    at = np.flatnonzero(found)
                    begin = np.searchsorted(text, text[at])
                    columns = [*(x.take(pa.array(text[at])) for x in keys), pa.array(windows[at].view(np.int64)), pa.array(at - begin)]
                    slots = [value[k : k + size][replaced[k : k + size]].view(np.int64) for k in at.tolist()]
                    columns.append(pa.array(slots, pa.list_(pa.int64())))
                    columns += [pa.array(np.full(len(at), x, np.int32)) for x in (reading, size)]
                    return pa.RecordBatch.from_arrays(columns, names)

                def possible(windows: np.ndarray) -> np.ndarray:
                    bits = (windows & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)
                    return (wanted.value[0][bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)

                n_words, n_real = (np.bincount(x, minlength=len(part)) for x in (text, text[real]))
                short = (n_real > 0) & (n_real < WINDOW)
                sizes = wanted.value[1] if wanted else np.unique(n_words[short]).tolist()
                for size, windows in _windows(value, sizes):
                    found = text[: len(windows)] == text[size - 1 :]
                    found &= possible(windows) if wanted else (short & (n_words == size))[text[: len(windows)]]
                    yield made(found, windows, _WHOLE, size, text, np.zeros(len(text), bool))
                text, value = text[real], value[real]
                earlier: list[np.ndarray] = []
                worded = np.zeros(max(len(text) - WINDOW + 1, 0), bool)
                for reading, (word, replaced) in enumerate(readings):
                    replaced = replaced[real]
                    for size, windows in _windows(word[real], [WINDOW]):
                        found = text[: len(windows)] == text[size - 1 :]
                        if reading < 2:
                            sums = np.append(0, np.cumsum(replaced))
                            found &= sums[size:] - sums[:-size] <= size - PLAIN_WORDS
                            worded |= found
                        elif not wanted:
                            found &= worded | ~np.isin(text[: len(windows)], text[: len(windows)][worded])
                        if wanted:
                            found &= possible(windows)
                            for other in earlier:
                                found &= windows != other
                            earlier.append(windows)
                        yield made(found, windows, reading, size, text, replaced)

    names = ["key", "text_hash", "window", "place", "slots", "reading", "words"]
    schema = "key long, text_hash long, window long, place long, slots array<long>, reading int, words int"
    return rows.select(F.col(key).cast("long"), F.xxhash64("text"), "text").mapInArrow(cut, schema).withColumnRenamed("key", key)


def window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each value of the lowest 24 hash bits, 2 MB however many windows there are."""
    bit = F.col("window").bitwiseAND((1 << _FILTER_BITS) - 1)
    octet = F.shiftright(bit, 3).alias("octet")
    value = F.expr("shiftleft(1, cast(window & 7 as int))")
    table = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    found = windows.groupBy(octet).agg(F.bit_or(value).alias("bits")).toArrow()
    table[found["octet"].to_numpy()] = found["bits"].to_numpy()
    return table


def benchmark_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5) -> DataFrame:
    """``doc_id, item_id, coverage, exact`` for documents with at least ``coverage`` of an item's windows.

    Windows count where they line up as one passage whose replaced values are consistent in one reading of the item;
    ``exact`` tells that no value was changed.  Items of fewer than eight words must occur as a whole.  Null texts match
    nothing.  Rows that share an id, or have none, are judged by their own texts; those with equal texts give one result.
    """
    return _leaking_texts(docs, items, coverage).drop("text_hash")


def without_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose texts have no benchmark item."""
    leaked = _leaking_texts(docs, items, coverage).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(leaked["doc_id"]) & (F.xxhash64(docs["text"]) == leaked["text_hash"])
    return docs.join(leaked, same, "left_anti")


def _leaking_texts(docs: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """The leaks with the xxHash64 of the document's text."""
    spark = docs.sparkSession
    item, doc = ["item_id", "item_hash"], ["doc_id", "text_hash"]
    asked = template_windows(items, "item_id").withColumnRenamed("text_hash", "item_hash")
    sizes = asked.groupBy("item_hash").agg(F.count_distinct("place").alias("size"))
    lengths = sorted(r["words"] for r in asked.where(F.col("reading") == _WHOLE).select("words").distinct().collect())
    wanted = spark.sparkContext.broadcast((window_filter(asked), lengths))
    asked = asked.select(*item, "window", "reading", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    met = template_windows(docs, "doc_id", wanted).drop("reading", "words").join(asked, "window")
    pairs = F.zip_with("item_slots", "slots", lambda asked, said: F.struct(asked.alias("asked"), said.alias("said")))
    passages = met.groupBy(*doc, *item, "reading", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values")
    )
    asked_values = F.array_distinct(F.transform("values", lambda v: v["asked"]))
    same = F.forall("values", lambda v: v["asked"] == v["said"])
    consistent = passages.where(F.size(asked_values) == F.size("values"))
    places = consistent.select(*doc, *item, F.explode("places").alias("place"), same.alias("same"))
    places = places.groupBy(*doc, *item, "place").agg(F.some("same").alias("same"))
    found = places.groupBy(*doc, *item).agg(F.count("*").alias("n"), F.every("same").alias("exact"))
    share = (F.col("n") / F.col("size")).alias("coverage")
    leaks = found.join(sizes, "item_hash").select("doc_id", "item_id", share, "exact", "text_hash")
    return leaks.where(F.col("coverage") >= coverage)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
