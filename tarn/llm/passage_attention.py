"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, yet a few passages may decide.  Each passage of up to 64 words is encoded, a
gated attention network learns from the document labels how much each passage counts, and the weighted sum of
the encodings is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.byte_text import buffer, slices, span_hashes, words
from tarn.llm.folds import held_out, training_sample
from tarn.sources.tables import read_table

PASSAGE_WORDS = 64
#: Kinds of bytes: each punctuation mark by itself, then lower case, upper case, digits, line ends, other bytes.
_KIND = np.full(256, 36)
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_MARKS] = np.arange(len(_MARKS))
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[10] = 32, 33, 34, 35
#: From this score on a document counts as good.
GOOD = 0.7
FEATURES = 40

Weights = dict[str, np.ndarray]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the offsets of each text's passages; a text without words has one of zeros.

    Features are the shares of each kind of byte, the mean word length, and the shares of words that repeat in
    the passage or follow themselves.
    """
    found, sizes = [np.zeros((0, FEATURES), np.float32)], [0]
    for part in slices(texts):
        data, offsets = buffer(part)
        starts, ends, text = words(data, offsets)
        n_words = np.bincount(text, minlength=len(part))
        first_word = np.cumsum(n_words) - n_words
        n = np.maximum(1, -(-n_words // PASSAGE_WORDS))
        first = np.cumsum(n) - n
        rows = np.zeros((int(n.sum()), FEATURES), np.float32)
        if len(starts):
            place = np.arange(len(starts)) - first_word[text]
            passage = first[text] + place // PASSAGE_WORDS
            begin = np.flatnonzero(np.diff(passage, prepend=-1))
            filled = passage[begin]
            size = np.diff(np.append(begin, len(starts)))
            edges = np.stack([starts[begin], ends[np.append(begin[1:], len(starts)) - 1]], 1)
            length = np.diff(edges, axis=1)[:, 0]
            owner = np.repeat(np.arange(len(filled)), length)
            inside = np.arange(len(owner)) + np.repeat(edges[:, 0] - (np.cumsum(length) - length), length)
            kinds = np.bincount(owner * 37 + _KIND[data[inside]], minlength=37 * len(filled)).reshape(-1, 37)
            rows[filled, :37] = kinds / length[:, None]
            rows[filled, 37] = length / size / 10
            hashes = span_hashes(data, starts, ends)
            own = np.repeat(np.arange(len(filled)), size)
            order = np.lexsort((hashes, own))
            again = (np.diff(hashes[order]) == 0) & (np.diff(own[order]) == 0)
            rows[filled, 38] = np.bincount(own[order][1:][again], minlength=len(filled)) / size
            follows = (np.diff(hashes) == 0) & (np.diff(own) == 0)
            rows[filled, 39] = np.bincount(own[1:][follows], minlength=len(filled)) / size
        found.append(rows)
        sizes.extend(n.tolist())
    return np.concatenate(found), np.cumsum(sizes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(w: Weights, features: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All layers' values; ``score`` has one number between 0 and 1 for each document."""
    starts, owner = offsets[:-1], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    x = (features - w["mean"]) / w["spread"]
    code = np.tanh(x @ w["encode"] + w["shift"])
    plain, gate = np.tanh(code @ w["look"]), _sigmoid(code @ w["gate"])
    pull = (plain * gate) @ w["pull"]
    pull = np.exp(pull - np.maximum.reduceat(pull, starts)[owner])
    attention = pull / np.add.reduceat(pull, starts)[owner]
    document = np.add.reduceat(attention[:, None] * code, starts)
    score = _sigmoid(document @ w["out"] + w["bias"])
    return locals()


def _gradients(w: Weights, f: dict[str, np.ndarray], labels: np.ndarray) -> Weights:
    error = (f["score"] - labels) / len(labels)
    document = np.outer(error, w["out"])[f["owner"]]
    gain = (document * f["code"]).sum(1)
    attention = f["attention"]
    pull = attention * (gain - np.add.reduceat(attention * gain, f["starts"])[f["owner"]])
    joint = np.outer(pull, w["pull"])
    plain = joint * f["gate"] * (1 - f["plain"] ** 2)
    gate = joint * f["plain"] * f["gate"] * (1 - f["gate"])
    code = attention[:, None] * document + plain @ w["look"].T + gate @ w["gate"].T
    code *= 1 - f["code"] ** 2
    return {
        "encode": f["x"].T @ code, "shift": code.sum(0), "look": f["code"].T @ plain, "gate": f["code"].T @ gate,
        "pull": (f["plain"] * f["gate"]).T @ pull, "out": f["document"].T @ error, "bias": error.sum(keepdims=True),
    }


def train(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, epochs: int = 12, width: int = 16) -> Weights:
    """Adam over batches of 64 documents, with the two labels weighted alike by repetition of the rarer one."""
    random = np.random.default_rng(5)
    shapes = {"encode": (FEATURES, width), "look": (width, 8), "gate": (width, 8), "pull": (8,), "out": (width,)}
    w = {k: random.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
    w |= {"shift": np.zeros(width), "bias": np.zeros(1)}
    fixed = {"mean": features.mean(0), "spread": features.std(0) + 0.01}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    size = max(map(len, groups))
    even = np.concatenate([np.resize(g, size) for g in groups if len(g)])
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(even), -(-len(even) // 64)):
            step += 1
            n = np.diff(offsets)[batch]
            ends = np.cumsum(n)
            rows = np.arange(ends[-1]) + np.repeat(offsets[batch] - (ends - n), n)
            f = forward(w | fixed, features[rows], np.append(0, ends))
            for k, g in _gradients(w, f, labels[batch]).items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                w[k] = w[k] - 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w | fixed


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Weights:
    """Weights learned from the documents of at most ``sample`` rows of ``labels`` (``doc_id``, ``quality``).

    Passages are encoded by the tasks; only their features reach the Spark driver.  Without labelled documents
    every text scores 0.5.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    chosen = F.broadcast(training_sample(known.dropDuplicates(["doc_id"]), sample))  # two numbers a row

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        features, offsets = passages(texts)
        return pa.array([features[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", encoded("text").alias("x"))
    rows = sorted(tuple(r) for r in rows.collect())
    if not rows:
        return train(np.zeros((1, FEATURES)), np.array([0, 1]), np.zeros(1), epochs=0) | {"out": np.zeros(16)}
    features = np.frombuffer(b"".join(r[2] for r in rows), np.float32).reshape(-1, FEATURES)
    offsets = np.cumsum([0, *(len(r[2]) // (4 * FEATURES) for r in rows)])
    return train(features, offsets, np.array([r[1] for r in rows], float))


def quality_score(text: Column, weights: Weights, spark: SparkSession) -> Column:
    """The chance that a whole text is good, from 0 to 1; null and empty texts get the score of an empty passage."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(forward(shared.value, *passages(texts))["score"])

    return scored(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    weights = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"), 4)))
    score = quality_score(F.col("text"), weights, spark)
    found = docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
