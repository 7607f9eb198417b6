"""Per-page scan for anchors: the one piece of link extraction that needs Python.

Anchors are collected inside a container, a ``div`` whose ``id`` is ``bodyContent`` (tag and value compared without
case).  A page counts as well-formed only if its XHTML is a well-formed XML document; no DTD or external entity is
ever loaded.  Links of other pages are lost, or read by the rules of ordinary HTML where the caller asks for them.
Both need the state of open elements along the whole page, which SQL expressions can't carry in linear time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle

CONTAINER = "bodyContent"
# Pages held as Python text at a time; a batch from Spark can have thousands.
SLICE = 50
SCAN_SCHEMA = "line_id bigint, page string, ok boolean, has_body boolean, hrefs array<string>"

_ARROW_SCHEMA = pa.schema(
    [
        ("line_id", pa.int64()),
        ("page", pa.string()),
        ("ok", pa.bool_()),
        ("has_body", pa.bool_()),
        ("hrefs", pa.list_(pa.string())),
    ]
)


def as_standalone(html: str) -> str:
    """The page declared as standalone XML, so that entities left to an external DTD count as undefined."""
    declared = re.match(r"<\?xml\s[^>]*\?>", html)
    if not declared:
        return '<?xml version="1.0" standalone="yes"?>' + html
    head = declared[0]
    if "standalone" in head:
        head = re.sub(r"""(standalone\s*=\s*)(["'])no\2""", r"\1\2yes\2", head)
    else:
        head = re.sub(r"\s*\?>$", ' standalone="yes"?>', head)
    return head + html[declared.end() :]


def scan_anchors(
    html: str | None, container: str = CONTAINER, texts: list[str] | None = None
) -> tuple[bool, bool, list[str]]:
    """Return (well-formed, has a body container, hrefs inside the container).

    ``texts`` receives the text inside each of these anchors, that of nested elements included.
    """
    from xml.parsers import expat

    if not html:
        return False, False, []
    parser = expat.ParserCreate()
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    depth = 0
    has_body = False
    hrefs: list[str] = []
    pieces: list[str] = []
    opened: list[tuple[int, int, int]] = []  # depth, number of the anchor, first piece of its text
    found: dict[int, str] = {}

    def start(name: str, attrs: dict[str, str]) -> None:
        nonlocal depth, has_body
        if depth == 0:
            own = attrs.get("id")
            if name.lower() == "div" and own is not None and own.lower() == container.lower():
                depth = 1
                has_body = True
            return
        depth += 1
        if name.lower() == "a":
            href = attrs.get("href")
            if href is not None:
                opened.append((depth, len(hrefs), len(pieces)))
                hrefs.append(href)

    def end(name: str) -> None:
        nonlocal depth
        if opened and opened[-1][0] == depth:
            _, number, first = opened.pop()
            if texts is not None:
                found[number] = "".join(pieces[first:])
            if not opened:
                pieces.clear()
        if depth > 0:
            depth -= 1

    def text(data: str) -> None:
        if opened:
            pieces.append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    if texts is not None:
        parser.CharacterDataHandler = text
    try:
        parser.Parse(as_standalone(html), True)
    except expat.ExpatError:
        return False, False, []
    if texts is not None:
        texts.extend(found[k] for k in range(len(hrefs)))
    return True, has_body, hrefs


# What hides tags (comments, character data), or the start of a tag.
_OPENING = re.compile(r"<!--|<!\[CDATA\[|</?([A-Za-z][^\s/>]*)")
_QUOTE_OR_END = re.compile(r"[>\"']")
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++)))?+""")


def _tag_end(html: str, at: int) -> int:
    """Where the next '>' outside quotes lies, or -1."""
    while found := _QUOTE_OR_END.search(html, at):
        if found[0] == ">":
            return found.start()
        at = html.find(found[0], found.end()) + 1
        if not at:
            return -1
    return -1


def _attribute(tag: str, wanted: str) -> str | None:
    """The first value of an attribute in the text between a tag's name and its end."""
    for found in _ATTRIBUTE.finditer(tag):
        if found[1] == wanted:
            return unescape(found[2] or found[3] or found[4] or "")
    return None


def scan_loose_anchors(html: str | None, container: str = CONTAINER) -> tuple[bool, list[str]]:
    """Return (has a body container, hrefs inside it) for ordinary HTML, well-formed or not.

    Only ``div`` tags count for nesting, and a container without its end tag holds the rest of the page.  Tags in
    comments, scripts and styles don't count; a self-closed element holds nothing.
    """
    depth, has_body, hrefs, at = 0, False, [], 0
    html = html or ""
    last_end = html.rfind(">")
    while found := _OPENING.search(html, at):
        if found[1] is None:
            close = html.find("-->" if found[0] == "<!--" else "]]>", found.end())
            if close < 0:
                break
            at = close + 3
            continue
        end = _tag_end(html, found.end()) if found.end() <= last_end else -1
        if end < 0:
            at = found.end()
            continue
        name, tag, at = found[1].lower(), html[found.end() : end], end + 1
        if html[found.start() + 1] == "/":
            depth -= name == "div" and depth > 0
        elif name == "a":
            href = _attribute(tag, "href") if depth else None
            if href is not None:
                hrefs.append(href)
        elif tag.endswith("/"):
            continue
        elif name == "div":
            if depth:
                depth += 1
            elif (_attribute(tag, "id") or "").lower() == container.lower():
                depth, has_body = 1, True
        elif name in ("script", "style"):
            closing = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            if not closing:
                break
            at = closing.start()
    return has_body, hrefs


def anchor_scanner(
    container: str = CONTAINER, strict: bool = True, texts: bool = False
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` body that turns (line_id, page, html) batches into scan results.

    Without ``strict``, pages that are not well-formed give the links that ordinary HTML reading finds.  With
    ``texts`` a last column holds the text of each anchor.
    """
    schema = _ARROW_SCHEMA.append(pa.field("texts", pa.list_(pa.string()))) if texts else _ARROW_SCHEMA

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            results, found = [], []
            for html in batch.column("html").to_pylist():
                found.append([] if texts else None)
                result = scan_anchors(html, container, found[-1])
                if not result[0] and not strict:
                    result = (False, *scan_loose_anchors(html, container))
                results.append(result)
            lists = [[r[k] for r in results] for k in range(3)] + ([found] if texts else [])
            columns = [pa.array(x, schema.field(k).type) for k, x in enumerate(lists, start=2)]
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), batch.column("page"), *columns], schema=schema)

    return scan


# Ship this module's code with the task, so executors need not have the
# package installed to run the scan.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
