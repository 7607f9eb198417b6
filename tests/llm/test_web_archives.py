"""Archives written and read back, compared with Python's own digests; pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from tarn.llm.web_archives import archived_pages, captures, read_records, write_archives
from tarn.session import run_path
from tests.compare import data_dir


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back_with_their_partners(spark):
    pages = [
        (3, "http://a.example/x y\r\nz", "<p>same</p>", 1),
        (1, "http://a.example/1", "<p>same</p>", 1),
        (7, None, "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 1),
        (8, "", "é東🙂" * 50_000, 1),
        (4, "http://b.example/", None, 1),
        (5, "http://b.example/", "", 1),
        (None, "http://c.example/", "no id", 1),
        (None, "http://d.example/", "no id", 1),
        (9, "http://e.example/", "twice", 1),
        (9, "http://e.example/", "twice", 1),
    ]
    path = run_path(spark, "archive-test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest int"), path)
    found = captures(spark, path).collect()
    assert len(found) == len(pages)
    by_id = {r["record_id"]: r for r in found}
    for page_id, _, html, _ in pages:
        if page_id is None:
            continue
        row, payload = by_id[f"<urn:page:{page_id}:response>"], (html or "").encode()
        assert (row["payload_digest"], row["payload_bytes"]) == (digest(payload), len(payload))
        assert f"page-id: {page_id}\r\n" in [m["text"] for m in row["metadata"]]
        assert row["request"]["text"] == f"GET {row['uri']} HTTP/1.1\r\n\r\n"
        first = {3: 1, 5: 4}.get(page_id)
        if first:
            assert (row["kind"], row["refers_to"]) == ("revisit", f"<urn:page:{first}:response>")
        else:
            assert row["kind"] == "response" and bytes(row["payload"]) == payload
    assert by_id["<urn:page:3:response>"]["uri"] == "http://a.example/x%20y%0D%0Az"
    assert by_id["<urn:page:7:response>"]["uri"] == "urn:page:7"


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    path = run_path(spark, "archive-test")
    write_archives(pages, path, least=3, pages_per_file=1)
    assert sorted(r["kind"] for r in captures(spark, path).collect()) == ["response"] * 3 + ["revisit"]


def test_an_empty_table_gives_no_captures(spark):
    path = run_path(spark, "archive-test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert captures(spark, path).collect() == []


def record(kind: str, name: str, block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *headers, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    """Each record in a gzip member of its own, a response that names its request, and a record without partner."""
    records = [
        record("warcinfo", "i", b"software: x\r\n"),
        record("request", "q", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nbody", "WARC-Concurrent-To: <q>"),
        record("metadata", "m2", b"b: 2\r\n", "WARC-Concurrent-To: <r>"),
        record("metadata", "m1", b"a: 1\r\n", "WARC-Concurrent-To: <r>"),
        record("response", "alone", b"HTTP/1.1 404 Not Found\r\n\r\n"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:3])))
    (tmp_path / "b.warc").write_bytes(b"".join(records[3:]))
    found = {r["record_id"]: r for r in captures(spark, str(tmp_path)).collect()}
    assert found.keys() == {"<r>", "<alone>"}
    assert bytes(found["<r>"]["payload"]) == b"body"
    assert found["<r>"]["request"]["record_id"] == "<q>"
    assert [m["record_id"] for m in found["<r>"]["metadata"]] == ["<m1>", "<m2>"]
    assert found["<alone>"]["request"] is None and found["<alone>"]["metadata"] is None


@pytest.mark.parametrize("damage", [lambda x: x[:-10], lambda x: x.replace(b"body", b"bodY")])
def test_damaged_records_are_refused(spark, tmp_path, damage):
    whole = record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nbody", f"WARC-Payload-Digest: sha1:{digest(b'body')}")
    (tmp_path / "a.warc").write_bytes(damage(whole))
    with pytest.raises(Exception, match="cut short|differs from its digest"):
        read_records(spark, str(tmp_path), "response").collect()


def test_archived_pages(spark):
    folder = data_dir("odd")
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(folder + "/pages.parquet").collect()]
    first: dict[bytes, int] = {}
    for page_id, payload in sorted(pages):
        first.setdefault(payload, page_id)
    want = {
        (i, len(p), digest(p), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
        for i, p in pages
    }
    assert {tuple(r) for r in archived_pages(spark, folder).collect()} == want
