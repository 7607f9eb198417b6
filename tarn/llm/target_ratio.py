"""Quality rules for whole documents, and a verdict by likeness to trusted text.

Words and word pairs are hashed into a fixed number of buckets and counted in trusted documents and in the whole
corpus.  A document's score is its mean log-likelihood ratio between the two multinomials, so length does not
matter; every document at or above a fixed threshold is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.byte_text import buffer, mixed, slices, span_hashes, spans, totals, words
from tarn.llm.folds import training_sample
from tarn.sources.tables import read_table

BUCKETS = 1 << 16
WINDOW = 8
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CODE_POINT = np.arange(256) & 0xC0 != 0x80
_NOT_LINE_END = np.arange(256) != 10

RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another one of their text, and which of them equal an earlier one."""
    order = np.lexsort((hashes, text))  # stable, so equal items stay in page order
    same = (np.diff(hashes[order]) == 0) & (np.diff(text[order]) == 0)
    some, later = np.zeros(len(text), bool), np.zeros(len(text), bool)
    later[order[1:][same]] = True
    some[order[:-1][same]] = True
    return some | later, later


def rule_counts(part: pa.Array) -> list[np.ndarray]:
    """The columns of ``RULES`` for each text."""
    data, offsets = buffer(part)
    n = len(part)
    starts, ends, text = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    in_word = np.cumsum(inside[:-1]) > 0
    line_starts, line_ends, line_text = spans(_NOT_LINE_END[data], offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[has_word], line_ends[has_word], line_text[has_word]
    _, again = _repeated(line_text, span_hashes(data, line_starts, line_ends))
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW:
        windows = np.zeros(len(starts) - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(windows)]
        whole = np.flatnonzero(text[: len(windows)] == text[WINDOW - 1 :])
        twice = whole[_repeated(text[whole], windows[whole])[0]]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW, -1)
    repeats = np.cumsum(covered[:-1]) > 0
    return [
        np.bincount(text, minlength=n),
        totals(in_word & _CODE_POINT[data], offsets),
        totals(_SYMBOL[data], offsets),
        np.bincount(line_text[again], minlength=n),
        np.bincount(text[repeats], minlength=n),
    ]


def gram_buckets(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and the text of each."""
    data, offsets = buffer(part)
    starts, ends, text = words(data, offsets)
    single = span_hashes(data, starts, ends)
    pair = mixed(single[:-1] * np.uint64(3) + single[1:])[text[:-1] == text[1:]]
    owner = np.concatenate([text, text[:-1][text[:-1] == text[1:]]])
    return (np.concatenate([single, pair]) % np.uint64(BUCKETS)).astype(np.int64), owner


def gram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in all rows' ``text``; each task adds up its own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                sums += np.bincount(gram_buckets(part)[0], minlength=BUCKETS)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # one row a bucket at most
        out[row["bucket"]] = row["n"]
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """The natural logarithm of each bucket's share of trusted text over its share of the corpus.

    Each trusted count is smoothed by one expected at the corpus's rate, so rare buckets stay near zero.
    """
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    weight = BUCKETS
    return np.log((trusted + weight * share) / (trusted.sum() + weight) / share)


def rule_columns(text: Column, ratios: np.ndarray, spark: SparkSession) -> Column:
    """A struct of ``RULES`` and ``score``, the mean log ratio of the text's words and pairs (0 without words)."""
    shared = spark.sparkContext.broadcast(ratios)

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in RULES)}, score: double>")
    def measured(texts: pa.Array) -> pa.Array:
        found = [[np.zeros(0, np.int64)] * 5 + [np.zeros(0)]]
        for part in slices(texts):
            buckets, owner = gram_buckets(part)
            sums = np.bincount(owner, shared.value[buckets], minlength=len(part))
            n = np.bincount(owner, minlength=len(part))
            found.append([*rule_counts(part), sums / np.maximum(n, 1)])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], [*RULES, "score"])

    return measured(text)


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = -0.1) -> DataFrame:
    """Every row's ``doc_id``, rule counts, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` holds the ``text`` of documents to resemble.  Fewer than 20 words, or over 30 % of words in
    repeated eight-word windows, fail the base rules; the rest are kept if ``score`` reaches ``threshold``.
    Null texts have no words.  Without trusted text all scores are 0.
    """
    spark = docs.sparkSession
    ratios = log_ratios(gram_counts(trusted), gram_counts(docs))
    found = docs.select("doc_id", rule_columns(F.col("text"), ratios, spark).alias("r")).select("doc_id", "r.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("score") >= threshold)
    return found.withColumn("base_failed", failed).withColumn("kept", kept)


def document_quality_rules(spark: SparkSession, folder: str, sample: int = 20_000) -> DataFrame:
    """The rules over all documents; those of at most ``sample`` labels of good ones are the trusted text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    # One number a row.
    return apply_quality_rules(docs, docs.join(F.broadcast(training_sample(good, sample)), "doc_id", "left_semi"))
