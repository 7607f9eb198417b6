"""Whole queries over the ``odd`` tables (nulls, repeated rows and ids) against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarn.llm import random_secrets, simhash_links, subword_language, target_ratio

PATTERNS = {
    "assign": re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r[0], r[1] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, rank of the kind and end of all secrets that the three patterns find."""
    least = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), k, m.end()) for k, kind in enumerate(PATTERNS) for m in PATTERNS[kind].finditer(text) if least[kind](m)]
    return sorted(found)


def test_secrets_of_all_documents(spark, folder, texts):
    def row(doc_id, text):
        spans = pattern_spans(text)
        said = ",".join(f"{[*PATTERNS][k]}:{a}:{b}" for a, k, b in spans)
        return doc_id, *(sum(k == rank for _, k, _ in spans) for rank in range(3)), hashlib.sha256(said.encode()).hexdigest()

    got = random_secrets.document_secrets(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    want = Counter(row(*r) for r in texts)
    assert Counter(map(tuple, got.collect())) == want and sum(r[1] > 0 for r in want) > 0


def test_many_secrets_in_one_text_and_their_redaction(spark):
    """The credentials below are made up for this test."""
    digits = "0123456789abcdef" * 2
    text = " ".join(f"é{k} token: ab{k:04}.{digits}" if k % 3 else f"AKIA{k:016} 😀" for k in range(1500))
    rows = spark.createDataFrame([(text,), ("",), (f"secret={digits}",)], "text string")
    spans = random_secrets.secret_spans(F.col("text"), random_secrets.discovery_limits(rows))
    got = rows.select("text", spans.alias("s"), random_secrets.redact(F.col("text"), spans).alias("r")).collect()
    for row in got:
        want = pattern_spans(row["text"])
        assert [tuple(s)[:3] for s in row["s"]] == want
        out, at = "", 0
        for start, _, end in want:
            out += row["text"][at:start] + "[secret]" if start >= at else ""
            at = max(at, end)
        assert row["r"] == out + row["text"][at:]


def test_quality_counts_of_all_documents(spark, folder, texts):
    def row(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeats = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 20 or 100 * len(repeats) > 30 * len(words)
        return doc_id, len(words), sum(map(len, words)), symbols, lines.total() - len(lines), len(repeats), failed

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = target_ratio.document_quality_rules(spark, folder)
    want = Counter(row(*r) for r in texts)
    assert Counter(map(tuple, got.select(names).collect())) == want
    assert all(sum(r[k] > 0 for r in want) > 0 for k in (3, 4, 5))
    assert got.where("base_failed and kept").count() == 0


def test_groups_of_all_documents(spark, folder, texts):
    got = simhash_links.document_components(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    prints = [f"{simhash_links.simhash(t.encode(), 4) & (2**64 - 1):016x}" for _, t in texts]
    assert Counter((r[0], r[1]) for r in got) == Counter((i, p) for (i, _), p in zip(texts, prints))
    groups = {r["fingerprint"]: r["component_id"] for r in got}
    values = [(int(p, 16), g) for p, g in groups.items()]
    assert all(g == h for p, g in values for q, h in values if (p ^ q).bit_count() <= 4)


def test_languages_of_held_out_documents(spark, folder, texts):
    got = subword_language.document_languages(spark, folder).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in got) == Counter((i, i is not None and zlib.crc32(str(i).encode()) % 4 == 2) for i, _ in texts)
    assert all(0 <= r["score"] <= 1 for r in got)
