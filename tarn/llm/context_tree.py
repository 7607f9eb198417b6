"""Code lengths of texts under a context tree learned from a corpus (context-tree weighting).

A text is scored as its lower-cased words with one space before each and an end mark.  Each byte is eight binary
decisions.  For every decision, each depth of preceding bytes has a Krichevsky-Trofimov estimate, and the tree's
weighted block probabilities tell how much each depth counts.  The tree holds every context of the corpus.  It is weighed in
branches, one for each last three bytes of context; only the part above the branches is built in one place.
Scores of the most frequent byte grams are looked up in the tasks, all others by a visit to their branch.

The scores of a word-frequency model with add-one smoothing come along as a base line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.byte_text import WORD_BYTE, slices, span_hashes, spans, totals
from tarn.llm.folds import held_out
from tarn.session import run_path
from tarn.sources.tables import read_table

DEPTH = 6
BRANCH = 3  # so many last bytes of context name a branch of the tree
FREQUENT_GRAMS = 1 << 20
FREQUENT_WORDS = 1 << 18
_WORDS = DEPTH + 1  # the level that holds word counts beside those of the depths
_TOP = -1  # the level of what branches hand up
_END = 0xFF
_SLOT_BITS = 22
_KEYS_AT_ONCE = 1 << 23
_GRAMS_AT_ONCE = 1 << 18
_BYTES_AT_ONCE = 1 << 19  # of text; each takes some hundred bytes of memory while it is looked up
_GROUPS = 8  # so many groups of branches for each task, weighed one after the other
_NO_KEYS, _NO_COUNTS = np.zeros(0, np.uint64), np.zeros(0, np.int64)


def canonical(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as they are scored, each closed by ``DEPTH`` end marks, and the texts' offsets."""
    texts = [b" ".join([b"", *x.lower().split()]) for x in part.cast(pa.large_binary()).to_pylist()]
    close = bytes([_END]) * DEPTH
    offsets = np.cumsum([0, *(len(x) + DEPTH for x in texts)])
    return np.frombuffer(close.join([*texts, b""]), np.uint8), offsets


def byte_grams(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, itself in the lowest eight bits and the ``DEPTH`` bytes before it above; and which bytes count.

    All end marks of a text but the first only keep its bytes out of the next text's contexts.
    """
    padded = np.concatenate([np.full(7, _END, np.uint8), text])
    grams = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
    counted = np.ones(len(text), bool)
    for k in range(1, DEPTH):
        counted[offsets[1:] - k] = False
    return grams & _mask(DEPTH), counted


def _mask(depth: int) -> np.uint64:
    return np.uint64((1 << 8 * (depth + 1)) - 1)


def word_hashes(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and its text's number."""
    starts, ends, owner = spans(WORD_BYTE[text] & (text != _END), offsets)
    return span_hashes(text, starts, ends), owner


def _branch(key: Column) -> Column:
    return F.shiftright(key, 8).bitwiseAND((1 << 8 * BRANCH) - 1)


def corpus_counts(texts: DataFrame, path: str) -> None:
    """Write how often each byte gram of the full depth, and each word, occurs in all rows' ``text``.

    The table has ``level`` (the depth, or one more for words), ``key`` and ``n``.  Rows of level -1 are what the
    branches hand up to the top of the tree: a node as ``key``, its zeros as ``n``, its ``ones``, and ``weighted``, the
    logarithm of the branches' block probabilities.  Tasks add up their own texts first.
    """

    def rows(level: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(keys), level, np.int8)), pa.array(keys.view(np.int64)), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["level", "key", "n"])

    def distinct(level: int, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys.sort()
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        for start in range(0, len(new), _GRAMS_AT_ONCE):
            part = new[start : start + _GRAMS_AT_ONCE + 1]
            times = np.diff(part if len(part) > _GRAMS_AT_ONCE else np.append(part, len(keys)))
            yield rows(level, keys[part[: len(times)]], times)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {level: np.empty(_KEYS_AT_ONCE, np.uint64) for level in (DEPTH, _WORDS)}
        filled = dict.fromkeys(held, 0)
        for batch in batches:
            for part in slices(batch.column(0), _BYTES_AT_ONCE):
                text, offsets = canonical(part)
                grams, counted = byte_grams(text, offsets)
                for level, keys in ((DEPTH, grams[counted]), (_WORDS, word_hashes(text, offsets)[0])):
                    while len(keys):
                        at = filled[level]
                        new = keys[: _KEYS_AT_ONCE - at]
                        held[level][at : at + len(new)] = new
                        filled[level], keys = at + len(new), keys[len(new) :]
                        if filled[level] == _KEYS_AT_ONCE:
                            yield from distinct(level, held[level])
                            filled[level] = 0
        for level, keys in held.items():
            yield from distinct(level, keys[: filled[level]])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            deep = batch.column("level").to_numpy() == DEPTH
            held.append((batch.column("key").to_numpy()[deep].view(np.uint64), batch.column("n").to_numpy()[deep]))
            columns = [*batch.columns, pa.nulls(len(batch), pa.int64()), pa.nulls(len(batch), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names)
        if not held:
            return
        keys, n = (np.concatenate(x) for x in zip(*held))
        branch = keys >> np.uint64(8) & _mask(BRANCH - 1)
        order = np.argsort(branch)
        first = np.flatnonzero(np.append(True, np.diff(branch[order]) != 0)[: len(keys)])
        ends = np.unique(np.append(first[np.searchsorted(first, np.arange(0, len(keys), _GRAMS_AT_ONCE), "right") - 1], len(keys)))
        for start, end in zip(ends[:-1], ends[1:]):  # whole branches only
            part = order[start:end]
            for nodes in gram_nodes(keys[part], n[part]):
                node, zeros, ones, weighted = weigh_levels(*nodes, None, DEPTH, BRANCH)[1]
                columns = [np.full(len(node), _TOP, np.int8), node.view(np.int64), zeros.astype(np.int64), ones.astype(np.int64), weighted]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    names = ["level", "key", "n", "ones", "weighted"]
    schema = "level byte, key long, n long"
    parts = texts.select("text").mapInArrow(count, schema).withColumn("branch", _branch(F.col("key")))
    whole = parts.repartition("branch").groupBy("branch", "level", "key").agg(F.sum("n").alias("n"))
    whole.select("level", "key", "n").mapInArrow(weigh, schema + ", ones long, weighted double").write.parquet(path)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after eight steps up, exact to about 1e-12 for ``x`` from 0.5."""
    product = np.ones_like(x)
    for k in range(8):
        product *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


_SMALL = np.arange(1 << 12)
_HALVES, _WHOLES = _log_gamma(_SMALL + 0.5), _log_gamma(_SMALL + 1.0)


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    small = zeros + ones < len(_SMALL)
    a, b = (np.where(small, x, 0).astype(np.int64) for x in (zeros, ones))
    both = _HALVES[a] + _HALVES[b] - _WHOLES[a + b]
    a, b = zeros[~small], ones[~small]
    both[~small] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1.0)
    return both - np.log(np.pi)


def _grouped(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, the place of each given key among them, and the sums of ``columns``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new = np.flatnonzero(first)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(first) - 1
    return keys[new], place, *(np.add.reduceat(x[order], new) if len(new) else x for x in columns)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in the sorted ``table``, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _path(grams: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The node of the ``step``-th binary decision of each gram's last byte, and the decision.

    A node is the gram with its last byte replaced by a one and the decisions so far.
    """
    last = grams & np.uint64(255)
    node = (grams - last) | np.uint64(1 << step) | (last >> np.uint64(8 - step))
    return node, (last >> np.uint64(7 - step) & np.uint64(1)).astype(bool)


def gram_nodes(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of a byte's eight decisions, the nodes of the grams ``keys``, in order, with the zeros and ones decided there.

    No decision's estimates depend on another's nodes, so each can be weighed alone.
    """
    order = np.argsort(keys)
    keys, n = keys[order], n[order].astype(np.float64)
    for step in range(8):
        node, one = _path(keys, step)
        new = np.flatnonzero(np.append(True, node[1:] != node[:-1])[: len(keys)])
        yield node[new], *(np.add.reduceat(x, new) if len(new) else x for x in (n * ~one, n * one))


Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def weigh_levels(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, deepest: int, last: int
) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """Weigh each node's own estimate against those of its longer contexts, from depth ``deepest`` up to ``last``.

    Returns, from ``last`` down, each depth's nodes, estimates, weights of the own estimate, and places of the nodes
    in the depth above; then nodes, zeros, ones and ``longer`` of the depth above ``last``.
    """
    levels = []
    for depth in range(deepest, last - 1, -1):
        below, stop = _block(zeros, ones), np.ones(len(nodes))
        if longer is not None:
            stop = 1 / (1 + np.exp(np.clip(longer - below, -700, 700)))
            below = np.logaddexp(below, longer) - np.log(2)
        estimate = (ones + 0.5) / (zeros + ones + 1)
        above, place, zeros, ones, longer = _grouped(nodes & _mask(depth - 1), zeros, ones, below)
        levels.append((nodes, estimate, stop, place))
        nodes = above
    return levels[::-1], (nodes, zeros, ones, longer)


@dataclass(frozen=True)
class ContextTree:
    """For each depth the nodes with the chance of a one; and, of the deepest, what longer contexts build on.

    ``mixed`` is the part of the chance that is settled there, ``left`` the weight that longer contexts share.
    """

    nodes: list[np.ndarray]
    ones: list[np.ndarray]
    mixed: np.ndarray
    left: np.ndarray

    def grown(self, levels: list[Level], above: np.ndarray) -> ContextTree:
        """The tree with further depths; ``above`` are the nodes that the first of them builds on."""
        mixed, left = self.mixed, self.left
        if self.nodes:
            at, _ = _find(self.nodes[-1], above)
            mixed, left = mixed[at], left[at]
        chances = []
        for _, estimate, stop, place in levels:
            mixed, left = mixed[place], left[place]
            chances.append(mixed + left * estimate)
            mixed, left = mixed + left * stop * estimate, left * (1 - stop)
        return ContextTree(self.nodes + [x[0] for x in levels], self.ones + chances, mixed, left)

    def log10(self, grams: np.ndarray, steps: Iterable[int] = range(8)) -> np.ndarray:
        """The log10 probability of each gram's last byte after the others, or of only some of its eight decisions.

        Unknown nodes count as their longest known context.
        """
        out = np.zeros(len(grams))
        for step in steps:
            node, one = _path(grams, step)
            chance, rest = np.full(len(grams), 0.5), np.arange(len(grams))
            for depth in range(len(self.nodes) - 1, -1, -1):
                at, known = _find(self.nodes[depth], node[rest] & _mask(depth))
                chance[rest[known]] = self.ones[depth][at[known]]
                rest = rest[~known]
            out += np.log10(np.where(one, chance, 1 - chance))
        return out


def gram_scores(asked: DataFrame, path: str, parts: int, tree: Broadcast) -> DataFrame:
    """``row, score`` for ``asked`` (``row``, ``key``, ``n``): sums of the grams' log10 probabilities, ``n`` times each.

    Grams meet the counts of their branch in one task, which weighs a few branches at a time under the top of the
    ``tree``.  A row may come back in several parts.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size, whole, current = [], [], 0, None, None

        def grown(nodes: tuple[np.ndarray, ...]) -> ContextTree:
            levels, above = weigh_levels(*nodes, None, DEPTH, BRANCH)
            return tree.value.grown(levels, above[0])

        def scored() -> pa.RecordBatch:
            row, key, n = (np.concatenate(x) for x in zip(*held))
            distinct, back = np.unique(key, return_inverse=True)
            logs = sum(part.log10(distinct, [step]) for step, part in enumerate(whole))
            rows, _, sums = _grouped(row, logs[back] * n)
            return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums)], ["row", "score"])

        for batch in batches:
            group = batch.column("group").to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)]), len(group)).tolist()
            for start, end in zip(cuts[:-1], cuts[1:]):
                if group[start] != current:
                    if held:
                        yield scored()
                    counts, held, size, whole, current = [(_NO_KEYS, _NO_COUNTS)], [], 0, None, group[start]
                part = batch.slice(start, end - start)
                known = part.column("row").null_count  # the counts come first
                key, n = part.column("key").to_numpy().view(np.uint64), part.column("n").to_numpy()
                if known:
                    counts.append((key[:known], n[:known]))
                if known == len(part):
                    continue
                if whole is None:
                    grams = [np.concatenate(x) for x in zip(*counts)]
                    counts.clear()
                    whole = [grown(nodes) for nodes in gram_nodes(*grams)]
                    del grams
                held.append((part.column("row").slice(known).to_numpy(), key[known:], n[known:]))
                size += len(part) - known
                if size >= _GRAMS_AT_ONCE:
                    yield scored()
                    held, size = [], 0
        if held:
            yield scored()

    counts = asked.sparkSession.read.parquet(path).where(F.col("level") == DEPTH)
    both = counts.select(F.lit(None).cast("long").alias("row"), "key", "n").union(asked.select("row", "key", "n"))
    group = F.pmod(F.xxhash64(_branch(F.col("key"))), F.lit(parts * _GROUPS)).alias("group")
    placed = both.select("row", "key", "n", group).repartition(parts, "group")
    return placed.sortWithinPartitions("group", F.col("row").asc_nulls_first()).mapInArrow(score, "row long, score double")


@dataclass(frozen=True)
class CorpusModel:
    """The top of the context tree, the frequent grams and words, and a table with the counts of all."""

    tree: ContextTree
    grams: np.ndarray
    values: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    least: int
    texts: int
    tokens: int
    distinct: int
    path: str
    parts: int


class FastTable:
    """Most of the frequent grams by hash, since nearly every byte is looked up here."""

    def __init__(self, model: CorpusModel):
        self.model = model
        self.keys = np.full(1 << _SLOT_BITS, ~np.uint64(0))
        self.values = np.zeros(1 << _SLOT_BITS, np.float32)
        slots = self.slots(model.grams)
        self.keys[slots] = model.grams
        mine = self.keys[slots] == model.grams
        self.values[slots[mine]] = model.values[mine]

    @staticmethod
    def slots(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def log10(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each gram, and which grams are frequent; the others have zero."""
        slots = self.slots(grams)
        out, known = self.values[slots].astype(np.float64), self.keys[slots] == grams
        missed = np.flatnonzero(~known)
        at, known[missed] = _find(self.model.grams, grams[missed])
        out[missed] = np.where(known[missed], self.model.values[at] if len(self.model.values) else 0, 0)
        return out, known


def learn(texts: DataFrame) -> CorpusModel:
    """Count the whole of ``texts``, build the top of the tree, and score the most frequent grams in advance."""
    spark = texts.sparkSession
    path = run_path(spark, "context-counts")
    corpus_counts(texts, path)
    table = spark.read.parquet(path)
    top = table.where(F.col("level") == _TOP).groupBy("key").agg(*[F.sum(x).alias(x) for x in ("n", "ones", "weighted")]).toArrow()
    node, zeros, ones, weighted = (top[x].to_numpy() for x in ("key", "n", "ones", "weighted"))
    order = np.argsort(node)
    node, zeros, ones = node[order].view(np.uint64), zeros[order].astype(np.float64), ones[order].astype(np.float64)
    levels, above = weigh_levels(node, zeros, ones, weighted[order], BRANCH - 1, 0)
    tree = ContextTree([], [], np.zeros(1), np.ones(1)).grown(levels, above[0])
    steps = [round(2 ** (k / 3)) for k in range(150)]
    over = [F.count_if(F.col("n") >= n).alias(f"n{k}") for k, n in enumerate(steps)]
    found = table.where(F.col("level") != _TOP).groupBy("level").agg(F.sum("n").alias("sum"), *over)
    sizes = {r["level"]: r for r in found.collect()}
    bounds = {DEPTH: FREQUENT_GRAMS, _WORDS: FREQUENT_WORDS}
    least = {x: next(n for k, n in enumerate(steps) if row[f"n{k}"] <= bounds[x]) for x, row in sizes.items()}
    parts = max(spark.sparkContext.defaultParallelism, (sizes[DEPTH]["n0"] if sizes else 0) // _GRAMS_AT_ONCE)

    def frequent(level: int) -> DataFrame:
        return table.where((F.col("level") == level) & (F.col("n") >= least.get(level, 1)))

    asked = frequent(DEPTH).select(F.col("key").alias("row"), "key", F.lit(1).cast("long").alias("n"))
    scores = gram_scores(asked, path, parts, spark.sparkContext.broadcast(tree)).select("row", F.col("score").cast("float")).toArrow()
    grams, values = scores["row"].to_numpy().view(np.uint64), scores["score"].to_numpy()
    del scores
    by_gram = np.argsort(grams)
    kept = frequent(_WORDS).select("key", "n").toArrow()
    known, counts = kept["key"].to_numpy().view(np.uint64), kept["n"].to_numpy()
    order = np.argsort(known)
    n_texts = texts.count()
    row = sizes.get(_WORDS)
    tokens, distinct = (row["sum"], row["n0"]) if row else (0, 0)
    return CorpusModel(
        tree, grams[by_gram], values[by_gram], known[order], counts[order], least.get(_WORDS, 1), n_texts,
        tokens + n_texts, distinct + (n_texts > 0), path, parts,
    )


_WORKER: dict[str, FastTable] = {}
_SCORES = (
    "struct<score: double, n_words: long, n_known: long, log_counts: double, rare: array<struct<key: long, n: long>>, "
    "grams: array<struct<key: long, n: long>>>"
)
_COUNTED = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))


def _lists(keys: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` texts its distinct ``keys`` and how often it has them; ``owner`` has the keys' texts."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.flatnonzero(np.append(True, (np.diff(keys) != 0) | (np.diff(owner) != 0))[: len(keys)])
    times = np.diff(np.append(new, len(keys)))
    ends = np.searchsorted(owner[new], np.arange(n + 1))
    pairs = pa.StructArray.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(times)], ["key", "n"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs).cast(_COUNTED)


def code_lengths(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs`` (``doc_id``, ``text``).

    Scores are log10 probabilities of whole texts; ``score`` is the tree's, ``base_score`` that of the word
    frequencies.  A token is a word or the end.  Null texts count as empty.  Frequent grams and words are looked up in
    the tasks, rare ones by joins with the counts of all.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    tree = spark.sparkContext.broadcast(model.tree)

    def measure(part: pa.Array) -> list:
        model = shared.value
        if model.path not in _WORKER:
            _WORKER.clear()
            _WORKER[model.path] = FastTable(model)
        text, offsets = canonical(part)
        grams, counted = byte_grams(text, offsets)
        values = np.zeros(len(text))
        places, grams = np.flatnonzero(counted), grams[counted]
        values[places], held = _WORKER[model.path].log10(grams)
        missed = _lists(grams[~held], np.searchsorted(offsets, places[~held], "right") - 1, len(part))
        hashes, owner = word_hashes(text, offsets)
        distinct, back = np.unique(hashes, return_inverse=True)
        at, frequent = _find(model.words, distinct)
        counts = np.where(frequent, model.word_counts[at] if len(model.words) else 0, 0)
        known = frequent[back]
        logs = np.bincount(owner, np.log10(counts + 1.0)[back], minlength=len(part)).astype(np.float64)  # whole numbers if there are no words
        n_words, n_known = (np.bincount(x, minlength=len(part)) for x in (owner, owner[known]))
        return [totals(values, offsets), n_words, n_known, logs, _lists(hashes[~known], owner[~known], len(part)), missed]

    @F.arrow_udf(_SCORES)
    def measured(texts: pa.Array) -> pa.Array:
        names = ["score", "n_words", "n_known", "log_counts", "rare", "grams"]
        found = [pa.StructArray.from_arrays([*map(pa.array, x[:4]), *x[4:]], names) for x in map(measure, slices(texts, _BYTES_AT_ONCE))]
        types = [pa.float64(), pa.int64(), pa.int64(), pa.float64(), _COUNTED, _COUNTED]
        return pa.concat_arrays(found) if found else pa.array([], pa.struct(list(zip(names, types))))

    folder = run_path(spark, "code-lengths")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), measured("text").alias("m"))
    rows.select("doc_id", "row", "m.*").write.parquet(folder)
    scored = spark.read.parquet(folder)
    counts = spark.read.parquet(model.path).where((F.col("level") == _WORDS) & (F.col("n") < model.least))
    rare = scored.select("row", F.inline("rare")).withColumnRenamed("n", "times")
    met = rare.join(counts.select("key", "n"), "key")
    sums = met.groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")
    )
    parts = gram_scores(scored.select("row", F.inline("grams")), model.path, model.parts, tree)
    more = parts.groupBy("row").agg(F.sum("score").alias("more_score"))
    end_known = int(model.texts > 0)
    n_tokens = F.col("n_words") + 1
    logs = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0)) + F.log10(F.lit(model.texts + 1.0))
    total = F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    return scored.join(sums, "row", "left").join(more, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + end_known).alias("n_known"),
        (logs - n_tokens * total).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7)
    model = learn(docs.where(~out))
    return code_lengths(docs, model).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
