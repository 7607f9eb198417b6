"""Language of whole texts from averaged embeddings of hashed subwords and a linear softmax.

A subword is a run of three or four lower-cased bytes.  Since the softmax sees only the average, embeddings and
output weights multiply into one table of language scores per subword, which makes prediction a table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.byte_text import LOWER, buffer, slices, totals
from tarn.llm.folds import held_out, training_sample
from tarn.sources.tables import read_table

SUBWORD_BYTES = (3, 4)
_BITS = 15


def subwords(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the subword at each byte, and which bytes begin one that ends within its text."""
    lower = LOWER[data].astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    for k in range(min(length, len(data))):
        code[: len(data) - k] += lower[k:] << np.uint32(8 * k)
    whole = np.ones(len(data), bool)
    for k in range(1, length):
        whole[offsets[1:][offsets[1:] - k >= offsets[:-1]] - k] = False
    return (code * np.uint32(0x9E3779B1) + np.uint32(length)) >> np.uint32(32 - _BITS), whole


@dataclass(frozen=True)
class LanguageModel:
    """``table``: a score of each language for each subword; ``sharpness`` turns averages into calibrated odds.

    Predictions below ``threshold`` are too unsure to be accepted.
    """

    languages: list[str]
    table: np.ndarray
    sharpness: float
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row for each text and one column for each language."""
        rows = []
        for part in slices(texts):
            data, offsets = buffer(part)
            sums = np.zeros((len(part), len(self.languages)))
            n = np.zeros(len(part))
            for length in SUBWORD_BYTES:
                buckets, whole = subwords(data, offsets, length)
                n += totals(whole, offsets)
                for k in range(len(self.languages)):
                    sums[:, k] += totals(np.where(whole, self.table[k][buckets], np.float32(0)), offsets)
            rows.append(softmax(self.sharpness * sums / np.maximum(n, 1)[:, None]))
        return np.concatenate(rows) if rows else np.zeros((0, len(self.languages)))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train_language_model(
    texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 6, rate: float = 2.0, precision: float = 0.99
) -> LanguageModel:
    """Stochastic gradient descent over the texts; every fifth one is kept for calibration.

    The acceptance threshold is the lowest at which accepted calibration texts are right in ``precision`` of cases.
    """
    languages = sorted(set(labels))
    wanted = np.array([languages.index(x) for x in labels], np.int64)
    bags = []
    for text in texts:
        data, offsets = buffer(pa.array([text]))
        found = [buckets[whole] for buckets, whole in (subwords(data, offsets, n) for n in SUBWORD_BYTES)]
        bags.append(np.unique(np.concatenate(found), return_counts=True))
    random = np.random.default_rng(11)
    embeddings = random.normal(0, 0.1, (1 << _BITS, dimensions)).astype(np.float32)
    output = np.zeros((dimensions, len(languages)), np.float32)
    kept = np.arange(len(texts)) % 5 == 4
    learned = np.flatnonzero(~kept)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(learned).tolist():
            buckets, n = bags[k]
            if not len(buckets):
                continue
            weights = (n / n.sum()).astype(np.float32)
            mean = weights @ embeddings[buckets]
            error = softmax(mean @ output)
            error[wanted[k]] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            embeddings[buckets] -= step * len(buckets) ** 0.5 * np.outer(weights, back)
    table = np.ascontiguousarray((embeddings @ output).T)
    plain = LanguageModel(languages, table, 1.0, 0.0)
    check = np.flatnonzero(kept) if kept.any() else learned
    odds = np.log(np.maximum(plain.probabilities(pa.array([texts[k] for k in check], pa.string())), 1e-30))
    sharpness = min(
        (0.25 * 2**k for k in range(8)),
        key=lambda s: -np.log(np.maximum(softmax(s * odds)[np.arange(len(check)), wanted[check]], 1e-9)).mean(),
    )
    sure = softmax(sharpness * odds)
    best, right = sure.max(1), sure.argmax(1) == wanted[check]
    order = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
    threshold = float(best[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, table, sharpness, threshold)


def fit_language_model(labelled: DataFrame, sample: int = 4000) -> LanguageModel:
    """A model from ``text`` and ``lang`` of at most ``sample`` rows of ``labelled``; null languages teach nothing.

    Without any, every text is ``und``.
    """
    known = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    chosen = F.broadcast(training_sample(known.select("doc_id").distinct(), sample))  # one number a row
    rows = known.join(chosen, known["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi").withColumn("place", F.xxhash64("doc_id"))
    rows = sorted(rows.select("place", "text", "lang").collect())
    if not rows:
        return LanguageModel(["und"], np.zeros((1, 1 << _BITS), np.float32), 1.0, 2.0)
    return train_language_model([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct ``lang``, ``score`` and ``accepted``; ``und`` with score 0 for null texts and texts without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def predicted(texts: pa.Array) -> pa.Array:
        model = shared.value
        odds = model.probabilities(texts)
        best = odds.max(1)
        names = np.array(model.languages, object)[odds.argmax(1)]
        columns = [pa.array(names, pa.string()), pa.array(best), pa.array(best >= model.threshold)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(text.rlike(r"\p{L}"), predicted(text)).otherwise(none)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"), 4)
    model = fit_language_model(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), predict_language(F.col("text"), model, spark).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")
