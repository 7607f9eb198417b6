"""From dump lines to page records and clean link edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.urls import decode_href, link_target
from tarn.operators.anchors import CONTAINER, SCAN_SCHEMA, anchor_scanner


def page_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``name:xhtml`` lines at the first colon.

    Lines without a colon, with an empty name or with a '~' in the name give
    no row; names and html are kept exactly as written.
    """
    line = F.col(line_col)
    colon = F.instr(line, ":")
    return (
        lines.filter(colon > 1)
        .select(
            F.col("line_id"),
            line.substr(F.lit(1), colon - 1).alias("page"),
            line.substr(colon + 1, F.length(line)).alias("html"),
        )
        .filter(~F.col("page").contains("~"))
    )


def scan_pages(records: DataFrame, strict: bool = True, container: str = CONTAINER) -> DataFrame:
    """Parse every record's XHTML and list its distinct link targets inside the ``div`` with the id ``container``.

    Returns (line_id, page, ok, has_body, targets).  The XML scan is the only
    Python stage of the graph build; it runs over Arrow batches and hands back
    raw hrefs, which are decoded and matched in the JVM.  Targets are distinct
    within the record and never the record's own page.  Malformed pages get an
    empty list, or without ``strict`` the links that they hold as ordinary HTML.
    """
    scanned = records.select("line_id", "page", "html").mapInArrow(anchor_scanner(container, strict), SCAN_SCHEMA)
    names = F.transform("hrefs", lambda h: link_target(decode_href(h)))
    targets = F.array_distinct(F.filter(names, lambda t: t.isNotNull() & (t != F.col("page"))))
    return scanned.select("line_id", "page", "ok", "has_body", targets.alias("targets"))


def anchor_texts(records: DataFrame, container: str = CONTAINER) -> DataFrame:
    """Distinct (src, dst, text) of the anchors behind the links of well-formed pages.

    White space inside a text becomes one space, with none at the ends.
    """
    scan = anchor_scanner(container, texts=True)
    scanned = records.select("line_id", "page", "html").mapInArrow(scan, SCAN_SCHEMA + ", texts array<string>")
    anchors = scanned.select("page", F.explode(F.arrays_zip("hrefs", "texts")).alias("anchor"))
    text = F.trim(F.regexp_replace("anchor.texts", r"[ \t\r\n]+", " "))
    named = anchors.select(
        F.col("page").alias("src"), link_target(decode_href(F.col("anchor.hrefs"))).alias("dst"), text.alias("text")
    )
    return named.where(F.col("dst") != F.col("src")).distinct()


def parse_status(scanned: DataFrame) -> DataFrame:
    """Per record: well-formed flag, body-container flag and number of distinct targets."""
    return scanned.select(
        "line_id",
        "page",
        "ok",
        "has_body",
        F.size("targets").cast("bigint").alias("links"),
    )


def link_edges(scanned: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges over all records; repeated page records are united."""
    return scanned.select(F.col("page").alias("src"), F.explode("targets").alias("dst")).distinct()


def keep_parsed(scanned: DataFrame) -> DataFrame:
    """Only the records whose XHTML parsed, for runs that drop malformed pages."""
    return scanned.filter(F.col("ok"))
