"""Links of ordinary HTML and the texts of anchors, against worked pages and independent parsers."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import unquote_plus
from xml.etree import ElementTree

import pytest

from tarn.operators.anchors import scan_anchors, scan_loose_anchors
from tarn.plans import link_ranking as lr
from tarn.plans import link_reports as rp
from tests.compare import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize(
    "html, hrefs",
    [
        ("<DIV id='BODYcontent'><A href=./a.html>x<br><a href = './b.html' href='./c.html'>&nbsp;", ["./a.html", "./b.html"]),
        ("<div id=bodyContent><div></div><div/><a href='1'/></div><a href='2'>", ["1"]),
        ("<div id=bodyContent/><a href='1'>", []),
        ("<div id='bodyContent'><!-- <a href='1'></div> --><a href='2'><!-- open <a href='3'>", ["2"]),
        ("<div id='bodyContent'><script>'<a href=1></div>'</script><style><a href=2></style ><script src='x'/><a href=3>", ["3"]),
        ("<div id='bodyContent'><script>'<a href=1></scripts>'", []),
        ("<div id='bodyContent'><a title='a > b' href=\"x'y\"><a HREF='1'><a name=href><a href>", ["x'y", ""]),
        ("<div id='bodyContent'>1 < 2 <3 </ a> <a href='./a&amp;b&#33;.html'>", ["./a&b!.html"]),
        ("<div id='bodyContent'><a href='1'><a href='never closed>", ["1"]),
        ("<div data-id='bodyContent'><a href='1'></div><div id='other' id='bodyContent'><a href='2'>", []),
    ],
)
def test_ordinary_html(html, hrefs):
    assert scan_loose_anchors(html)[1] == hrefs


def test_another_container_and_empty_pages():
    page = "<div id='main'><a href='1'><div id='bodyContent'><a href='2'></div></div>"
    assert scan_loose_anchors(page, "MAIN") == (True, ["1", "2"])
    assert scan_loose_anchors(None) == scan_loose_anchors("") == (False, [])
    assert scan_anchors("<r><div id='main'><a href='1'/></div></r>", "main") == (True, True, ["1"])


def test_many_unclosed_tags_take_linear_time():
    assert scan_loose_anchors("<div id='bodyContent'>" + "<a href='x' " * 200_000)[1] == []


def test_both_readings_agree_on_well_formed_pages(spark, folder):
    pages = [r["html"] for r in lr.page_records(spark, folder).collect()]
    sound = [(html, scan_anchors(html)) for html in pages]
    sound = [(html, found[1:]) for html, found in sound if found[0]]
    assert sound and all(scan_loose_anchors(html) == found for html, found in sound)


class Reader(HTMLParser):
    """Links inside the container by Python's own HTML tokenizer."""

    def __init__(self, html: str):
        super().__init__()
        self.depth, self.hrefs = 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        first = dict(reversed(attrs))
        if tag == "div" and (self.depth or (first.get("id") or "").lower() == "bodycontent"):
            self.depth += 1
        # This tokenizer folds the case of attribute names, which count as written.
        if tag == "a" and self.depth and first.get("href") and "href" in self.get_starttag_text():
            self.hrefs.append(first["href"])

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.depth -= tag == "div" and self.depth > 0


def target(href: str, page: str) -> str | None:
    """The page that a link points to; the test data's few invalid escapes are left out by the callers."""
    found = re.fullmatch(r"(?s)\..*/([^/]*)\.html", unquote_plus(href))
    name = found[1] if found else ""
    return name if name and "~" not in name and name != page else None


def test_recovered_links(spark, folder):
    got = {(r["src"], r["dst"]): r["strict"] for r in rp.recovered_links(spark, folder).collect()}
    strict = {tuple(r) for r in lr.link_edges(spark, folder).collect()}
    assert {k for k, v in got.items() if v} == strict
    want = set(strict)
    for r in lr.page_records(spark, folder).collect():
        if not scan_anchors(r["html"])[0]:
            want |= {(r["page"], target(h, r["page"])) for h in Reader(r["html"]).hrefs if "%" not in h}
    assert want - {(s, None) for s, _ in want} - got.keys() == set()
    extra = got.keys() - want
    assert len(got) > len(strict) and len(extra) < 0.1 * len(got)


def test_page_aliases(spark, folder):
    pages, links = defaultdict(set), defaultdict(set)
    strict = {tuple(r) for r in lr.link_edges(spark, folder).collect()}
    for r in lr.page_records(spark, folder).collect():
        if not scan_anchors(r["html"])[0]:
            continue
        for box in ElementTree.fromstring(r["html"]).iter():
            if box.tag.lower() == "div" and (box.get("id") or "").lower() == "bodycontent":
                for a in box.iter():
                    if a.tag.lower() == "a" and a.get("href") and "%" not in a.get("href"):
                        dst = target(a.get("href"), r["page"])
                        text = re.sub("[ \t\r\n]+", " ", "".join(a.itertext())).strip(" ")
                        if dst and text:
                            pages[dst, text].add(r["page"])
    for src, dst in strict:
        links[dst].add(src)
    got = {(r["vertex"], r["alias"]): (r["pages"], r["share"]) for r in rp.page_aliases(spark, folder).collect()}
    assert pages.keys() <= got.keys()
    escaped = 0
    for (dst, text), (n, share) in got.items():
        assert share == n / len(links[dst]) <= 1
        escaped += n != len(pages[dst, text])
        assert n >= len(pages[dst, text])
    assert escaped < 0.15 * len(got)
