"""Web pages in WARC files, and captures put together from the records of such files.

Every page becomes three records: a request, a response and a metadata record, which name each other in
``WARC-Concurrent-To``.  A page with the same payload as an earlier one is written as a revisit, which refers to that
page's response and has no payload.  Spark's text writer stores the records (the last line end of a record is the one
that the writer adds), so a lost executor costs only its own files.

Reading works on any WARC files, plain or gzipped.  Each record type is parsed in the tasks, one record at a time, and
the three are joined through their identifiers to one row per capture.

Null html is an empty payload, and a null URL gets a name made from the page's id.  Rows that repeat a page_id give
captures with equal identifiers; each is returned with the metadata of all of them.  Rows without a page_id are
numbered by Spark.  Extra columns are left out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.session import run_path
from tarn.sources.tables import read_table

_RECORD = "record_id string, kind string, concurrent_to string, refers_to string, uri string, date string, " + (
    "payload_digest string, payload_bytes long, content binary"
)
_RECORD_ARROW = pa.schema(
    [(n, pa.string()) for n in ("record_id", "kind", "concurrent_to", "refers_to", "uri", "date", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("content", pa.binary())]
)
_BATCH_BYTES = 8 << 20


def base32_digest(sha1_hex: Column) -> Column:
    """A SHA-1 in the upper-case base 32 of archive headers, from its 40 hexadecimal digits."""
    groups = [F.lpad(F.conv(F.substring(sha1_hex, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header_value(text: Column) -> Column:
    """``text`` with spaces and control characters percent-encoded, so that it stays on its header line."""
    escaped = F.transform(F.split(text, ""), lambda c: F.when(c <= " ", F.concat(F.lit("%"), F.hex(c))).otherwise(c))
    return F.when(text.rlike(r"[\x00-\x20]"), F.array_join(escaped, "")).otherwise(text)


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record up to the line feed that closes it; headers without a value are left out."""
    lines = [F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v, F.lit("\r\n")) for k, v in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(x, F.lit("")) for x in lines], length, block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, least: int = 0, pages_per_file: int = 10_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder of gzipped WARC files.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest ``page_id`` is a response and
    the others revisit it.  ``pages_per_file`` bounds the files, as each is read by one task.
    """
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    # Only payloads that occur twice or more: most pages have no partner here.
    shared = named.where(F.octet_length("html") >= least).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    found = named.join(shared.where("n > 1").select("sha1", "first"), "sha1", "left")
    own = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("row-"), F.monotonically_increasing_id()))
    found = found.withColumn("key", own).withColumn("digest", F.concat(F.lit("sha1:"), base32_digest(F.col("sha1"))))

    def name(key: Column, kind: str) -> Column:
        return F.concat(F.lit("<urn:page:"), key, F.lit(f":{kind}>"))

    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    original = F.when(revisit, name(F.col("first").cast("string"), "response"))
    uri = F.coalesce(_header_value(F.when(F.col("url") != "", F.col("url"))), F.concat(F.lit("urn:page:"), "key"))
    dated = {"WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": uri}
    capture = name(F.col("key"), "response")
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    records = [
        _record(
            {
                "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
                "WARC-Record-ID": capture,
                **dated,
                "WARC-Payload-Digest": F.col("digest"),
                "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                "WARC-Refers-To": original,
                "Content-Type": "application/http; msgtype=response",
            },
            answer,
        ),
        _record(
            {
                "WARC-Type": "request",
                "WARC-Record-ID": name(F.col("key"), "request"),
                **dated,
                "WARC-Concurrent-To": capture,
                "Content-Type": "application/http; msgtype=request",
            },
            F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n")),
        ),
        _record(
            {
                "WARC-Type": "metadata",
                "WARC-Record-ID": name(F.col("key"), "metadata"),
                **dated,
                "WARC-Concurrent-To": capture,
                "Content-Type": "application/warc-fields",
            },
            F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
        ),
    ]
    lines = found.select(F.concat_ws("\n", *records).alias("value"))
    lines.write.option("compression", "gzip").option("maxRecordsPerFile", pages_per_file).text(path)


def _parsed(file: bytes, kinds: tuple[str, ...], payloads: bool) -> Iterator[dict]:
    """The records of one file whose type is among ``kinds``."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(file)) if file[:2] == b"\x1f\x8b" else io.BytesIO(file))
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers: dict[str, str] = {}
        while line := stream.readline().rstrip(b"\r\n"):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers[key.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        kind = headers.get("warc-type")
        if kind not in kinds:
            continue
        row = {
            "record_id": headers.get("warc-record-id"),
            "kind": kind,
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
        }
        if kind in ("request", "metadata"):
            yield row | {"content": block}
            continue
        head, _, payload = block.partition(b"\r\n\r\n")
        given = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind == "revisit":
            sizes = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            yield row | {"payload_digest": given or None, "payload_bytes": int(sizes[0]) if sizes else None}
            continue
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if len(given) == 32 and given.upper() != digest:
            raise ValueError(f"the payload of {row['record_id']} differs from its digest")
        yield row | {"payload_digest": digest, "payload_bytes": len(payload), "content": payload if payloads else None}


def read_records(spark: SparkSession, path: str, *kinds: str, payloads: bool = True) -> DataFrame:
    """The records of the given types in all WARC files under ``path``.

    ``content`` is the block of a request or metadata record and the HTTP payload of a response (null for revisits,
    and for all of them without ``payloads``).  Fails on a record that is cut short or differs from its digest.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                rows, size = [], 0
                for row in _parsed(file.as_py(), kinds, payloads):
                    rows.append(row)
                    size += 500 + len(row.get("content") or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One nested row per response or revisit, with its ``request`` and the array of its ``metadata`` records.

    A request belongs to the response that it names or that names it; a metadata record to the response it names.
    Requests and metadata records that belong to no response are left out.
    """
    answers = read_records(spark, path, "response", "revisit", payloads=payloads)
    detail = F.struct("record_id", F.col("content").cast("string").alias("text"))
    pair = F.coalesce("concurrent_to", "record_id")
    requests = read_records(spark, path, "request").groupBy(pair.alias("pair")).agg(F.min(detail).alias("request"))
    notes = read_records(spark, path, "metadata").groupBy(F.col("concurrent_to").alias("about"))
    notes = notes.agg(F.sort_array(F.collect_list(detail)).alias("metadata"))
    found = answers.withColumn("pair", pair).join(requests, "pair", "left")
    found = found.join(notes, found["record_id"] == notes["about"], "left")
    return found.select(
        "record_id", "kind", "uri", "date", "refers_to", "payload_digest", "payload_bytes",
        F.col("content").alias("payload"), "request", "metadata",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to archives, read them back and return what each capture says of its page's payload."""
    path = run_path(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), path)
    note = F.get("metadata", 0)["text"]
    return captures(spark, path, payloads=False).select(
        F.regexp_extract(note, r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("kind").alias("record_type"),
        F.regexp_extract("refers_to", r"<urn:page:(-?\d+):response>", 1).try_cast("long").alias("refers_to"),
    )
