"""Secrets in whole texts, found with Spark SQL functions only.

Three patterns find assigned, access-key and hexadecimal secrets.  Further ones are long tokens that pass a battery
of randomness tests over the alphabet of their likely encoding: uniform symbols (chi-squared), runs about the middle
of the alphabet, and correlation of neighbouring symbols.  Words can look random by chance, short ones most of all.
So a token must also be far likelier as random symbols than as text, by the symbol pairs of the corpus's own words,
and the limit is set by false-discovery control among tokens of the same encoding and similar length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.sources.tables import read_table

ASSIGNED = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Name, pattern and alphabet.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Symbols of words whose letter case is ignored; a space stands before the first.
SYMBOLS = " abcdefghijklmnopqrstuvwxyz0123456789+/"
_ODD = 0.02  # the share of symbols in text that follow no rule
_RUN = 64
_BLOCK = 1024
_SPANS = "array<struct<start: int, rank: int, end: int, value: string>>"


def _once(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """``value`` passed through ``steps``, each of which may use its argument often though it is computed once."""
    for step in steps:
        value = F.transform(F.array(value), step)[0]
    return value


def _earlier(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, zero and all values before it combined by ``add``.

    Sums of short runs come first, so that long arrays take little more time for each value than short ones.
    """

    def runs(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(v) / _RUN).cast("int"))
        return F.struct(v.alias("v"), F.transform(starts, lambda k: F.aggregate(F.slice(v, k * _RUN + 1, _RUN), F.lit(0), add)).alias("runs"))

    def offsets(s: Column) -> Column:
        before = F.transform(s["runs"], lambda _, k: F.aggregate(F.slice(s["runs"], F.lit(1), k), F.lit(0), add))
        return F.struct(s["v"].alias("v"), before.alias("before"))

    def each(s: Column) -> Column:
        def value(_: Column, k: Column) -> Column:
            run = F.floor(k / _RUN).cast("int")
            return F.aggregate(F.slice(s["v"], run * _RUN + 1, k - run * _RUN), F.get(s["before"], run), add)

        return F.transform(s["v"], value)

    return _once(values, runs, offsets, each)


def pattern_spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right, as ``(start, rank of the kind, end, value)`` in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def pairs(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        return F.zip_with(values, gaps, lambda v, gap: F.struct(v.alias("v"), F.length(gap).alias("gap"), F.length(v).alias("n")))

    def placed(pairs: Column) -> Column:
        before = _earlier(F.transform(pairs, lambda p: p["gap"] + p["n"]), lambda a, b: a + b)

        def span(p: Column, before: Column) -> Column:
            start = before + p["gap"]
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + p["n"]).alias("end"), p["v"].alias("value"))

        return F.zip_with(pairs, before, span)

    return F.when(text.rlike(pattern), _once(values, pairs, placed).cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def base_spans(text: Column) -> Column:
    """Assigned values of six or more characters, access keys of 20 or more, hexadecimal runs of 24 or more."""
    assigned = F.filter(
        pattern_spans(text, ASSIGNED, "assign"),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= 6,
    )
    return F.concat(assigned, pattern_spans(text, ACCESS, "access"), pattern_spans(text, HEX, "hex"))


def _by_encoding(token: Column, part: int) -> Column:
    chosen = F.lit(ENCODINGS[-1][part])
    for encoding in ENCODINGS[-2::-1]:
        chosen = F.when(token.rlike(encoding[1]), F.lit(encoding[part])).otherwise(chosen)
    return chosen


def _folded(text: Column) -> Column:
    return F.lower(F.translate(text, "-_", "+/"))


class Limits(dict[str, int]):
    """The least ``evidence`` of random tokens for each stratum, and the ``costs`` it is measured by."""

    def __init__(self, costs: list[float]):
        super().__init__()
        self.costs = costs


def pair_costs(texts: DataFrame) -> list[float]:
    """Minus the logarithm of each symbol's chance after each other one, in all words too short to be candidates."""
    words = texts.select(F.explode(F.split(_folded(F.col("text")), "[^a-z0-9+/]+")).alias("word"))
    words = words.where(F.length("word").between(1, 19)).groupBy("word").agg(F.count("*").alias("n"))
    spaced = F.concat(F.lit(" "), "word")
    pairs = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substr(spaced, i, F.lit(2)))
    found = words.select("n", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("n").alias("n"))
    counts = {r["pair"]: r["n"] for r in found.collect()}  # at most 39 times 38
    before, after = defaultdict(int), defaultdict(int)
    for (a, b), n in counts.items():
        before[a] += n
        after[b] += n
    total, size = sum(after.values()), len(SYMBOLS) - 1

    def cost(a: str, b: str) -> float:
        alone = (after[b] + 1) / (total + size)
        return -math.log((1 - _ODD) * (counts.get(a + b, 0) + alone) / (before[a] + 1) + _ODD / size)

    return [cost(a, b) for a in SYMBOLS for b in SYMBOLS]


def token_tests(token: Column, costs: list[float]) -> Column:
    """A struct with the token's ``stratum`` (encoding and length class), ``random`` and ``evidence``.

    ``random``: none of the three tests rejects randomness (3.5 standard deviations).  ``evidence``: by how
    much the token is likelier as random symbols than as text, as a logarithm in tenths, from 0 to 1,000.  Text reaches
    an evidence of ``10 * x`` with a chance of at most ``exp(-x)``.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in costs)), ",").cast("array<double>")
    alphabet = _by_encoding(token, 2)
    plain = F.when(alphabet == ENCODINGS[0][2], F.lower(token)).otherwise(F.translate(token, "-_", "+/"))

    def measured(s: Column) -> Column:
        size, n = F.length(s["alphabet"]), F.length(s["plain"])
        return F.struct(
            F.transform(
                F.sequence(F.lit(1), n), lambda i: F.position(F.substr(s["plain"], i, F.lit(1)), s["alphabet"]).cast("double")
            ).alias("codes"),
            size.cast("double").alias("size"),
            n.cast("double").alias("n"),
            s["name"].alias("name"),
            F.transform(
                F.sequence(F.lit(1), n), lambda i: F.position(F.substr(s["folded"], i, F.lit(1)), F.lit(SYMBOLS)) - 1
            ).alias("symbols"),
        )

    def sums(s: Column) -> Column:
        zero = F.lit(0.0)
        names = ("last", "runs", "high", "sum", "squares", "products")
        middle = (s["size"] + 1) / 2

        def step(a: Column, x: Column) -> Column:
            turned = (a["last"] == 0) | ((a["last"] > middle) != (x > middle))
            values = (
                x, a["runs"] + turned.cast("double"), a["high"] + (x > middle).cast("double"), a["sum"] + (x - middle),
                a["squares"] + (x - middle) * (x - middle),
                a["products"] + F.when(a["last"] == 0, zero).otherwise((a["last"] - middle) * (x - middle)),
            )
            return F.struct(*[v.alias(k) for v, k in zip(values, names)])

        def pair(a: Column, x: Column) -> Column:
            run = F.when(a["last"] == x, a["run"] + 1).otherwise(zero)
            return F.struct(x.alias("last"), run.alias("run"), (a["pairs"] + run).alias("pairs"))

        order = F.aggregate(s["codes"], F.struct(*[zero.alias(k) for k in names]), step)
        equal = F.aggregate(
            F.array_sort(s["codes"]), F.struct(*[zero.alias(k) for k in ("last", "run", "pairs")]), pair, lambda a: a["pairs"]
        )

        def surprise(a: Column, x: Column) -> Column:
            cost = F.get(table, a["last"] * len(SYMBOLS) + x)
            return F.struct(x.alias("last"), (a["cost"] + cost).alias("cost"))

        begin = F.struct(F.lit(0).alias("last"), zero.alias("cost"))
        as_text = F.aggregate(s["symbols"], begin, surprise, lambda a: a["cost"])
        letters = F.size(F.filter(s["symbols"], lambda x: x <= 26))
        kept = [s[k].alias(k) for k in ("size", "n", "name")]
        return F.struct(order.alias("o"), equal.alias("pairs"), as_text.alias("as_text"), letters.alias("letters"), *kept)

    def verdict(s: Column) -> Column:
        n, size, o = s["n"], s["size"], s["o"]
        uniform = (size * (2 * s["pairs"] + n) / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
        low = n - o["high"]
        mean = 1 + 2 * o["high"] * low / n
        runs = (o["runs"] - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(0.25)))
        serial = F.sqrt(n) * (o["products"] - o["sum"] * o["sum"] / n) / F.greatest(o["squares"] - o["sum"] * o["sum"] / n, F.lit(1.0))
        both_cases = F.when(s["name"] == "base64", s["letters"] * math.log(2)).otherwise(F.lit(0.0))
        as_random = n * F.log(size) - both_cases
        evidence = F.greatest(F.least(F.floor(10 * (s["as_text"] - as_random)), F.lit(1000)), F.lit(0)).cast("int")
        length = F.floor(2 * F.log2(n)).cast("string")
        random = (uniform < 3.5) & (F.abs(runs) < 3.5) & (F.abs(serial) < 3.5)
        return F.struct(
            F.concat_ws(":", s["name"], length).alias("stratum"), random.alias("random"), evidence.alias("evidence")
        )

    first = F.struct(
        alphabet.alias("alphabet"), plain.alias("plain"), _folded(token).alias("folded"), _by_encoding(token, 0).alias("name")
    )
    steps = F.array(first)
    for step in (measured, sums, verdict):  # an array of one, so that each step's values are computed once
        steps = F.transform(steps, step)
    return steps[0]


def discovery_limits(texts: DataFrame, rate: float = 0.01) -> Limits:
    """For each stratum the least ``evidence`` at which at most ``rate`` of the accepted tokens are expected to be text.

    Benjamini and Hochberg's rule, over counts of all candidate tokens by stratum and evidence.
    """
    tokens = texts.select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("token"))
    limits = Limits(pair_costs(texts))
    tests = tokens.select(token_tests(F.col("token"), limits.costs).alias("t")).select("t.*")
    counts = tests.groupBy("stratum", "evidence").agg(F.count("*").alias("n"), F.count_if("random").alias("random"))
    strata: dict[str, list] = defaultdict(list)
    for row in counts.collect():  # at most 1,001 for each encoding and length class
        strata[row["stratum"]].append(row)
    total = sum(r["n"] for rows in strata.values() for r in rows)
    for stratum, rows in strata.items():
        above = 0
        for row in sorted(rows, key=lambda r: -r["evidence"]):
            above += row["random"]
            if above and math.exp(-row["evidence"] / 10) * total <= rate * above:
                limits[stratum] = row["evidence"]
    return limits


def secret_spans(text: Column, limits: Limits) -> Column:
    """All spans of a text, ordered by start and kind: ``(start, rank, end, value)``.

    Random tokens count only where no pattern has matched.  Null texts have no spans.
    """
    text = F.coalesce(text, F.lit(""))
    base = base_spans(text)
    if not limits:
        return F.array_sort(base)
    least = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair])

    def accepted(span: Column) -> Column:
        tests = F.array(token_tests(span["value"], limits.costs))
        return F.exists(tests, lambda t: t["random"] & (t["evidence"] >= F.coalesce(F.try_element_at(least, t["stratum"]), F.lit(1001))))

    random = F.filter(pattern_spans(text, CANDIDATE, "random"), accepted)
    last = len(KINDS) - 1

    def reached(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["rank"] < last, s["end"]).otherwise(0))
        return F.struct(spans.alias("spans"), _earlier(ends, lambda a, b: F.greatest(a, b)).alias("reached"))

    def alone(s: Column) -> Column:
        def free(span: Column, k: Column) -> Column:
            after = F.get(s["spans"], k + 1)  # random tokens never overlap, so only the next span can begin within one
            return (span["rank"] < last) | (
                (F.get(s["reached"], k) <= span["start"]) & (after.isNull() | (after["start"] >= span["end"]))
            )

        return F.filter(s["spans"], free)

    return _once(F.array_sort(F.concat(base, random)), reached, alone)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""

    def blocks(s: Column) -> Column:
        """The text in blocks, since reaching a place in a long text takes time in proportion to the place."""
        starts = F.sequence(F.lit(0), F.floor(F.length(s["text"]) / _BLOCK).cast("int"))
        return F.struct(
            F.transform(starts, lambda k: F.substr(s["text"], k * _BLOCK + 1, F.lit(_BLOCK))).alias("blocks"),
            F.length(s["text"]).alias("n"),
            s["spans"].alias("spans"),
            _earlier(F.transform(s["spans"], lambda x: x["end"]), lambda a, b: F.greatest(a, b)).alias("reached"),
        )

    def cut(s: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _BLOCK).cast("int")
            whole = F.array_join(F.slice(s["blocks"], first + 1, F.floor(end / _BLOCK).cast("int") - first + 1), "")
            return F.substr(whole, start - first * _BLOCK + 1, end - start)

        def piece(span: Column, reached: Column) -> Column:
            return F.when(span["start"] >= reached, F.concat(between(reached, span["start"]), F.lit(mark))).otherwise("")

        rest = between(F.array_max(F.transform(s["spans"], lambda x: x["end"])), s["n"])
        return F.concat(F.array_join(F.zip_with(s["spans"], s["reached"], piece), ""), rest)

    def redacted(s: Column) -> Column:
        return F.when(F.size(s["spans"]) > 0, _once(s, blocks, cut)).otherwise(s["text"])

    return _once(F.struct(text.alias("text"), spans.alias("spans")), redacted)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the pattern spans, and the list of all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), discovery_limits(docs)).alias("found"))
    ranks = F.transform("found", lambda s: s["rank"])
    count = [F.size(F.array_remove(ranks, k)) for k in range(4)]
    count = [(F.size("found") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(KINDS, count)]
    base = span_list(F.filter("found", lambda s: s["rank"] < 3))
    return found.select("doc_id", *count[:3], F.sha2(base, 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"), count[3])
