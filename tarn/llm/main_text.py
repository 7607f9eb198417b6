"""Main text of web pages from flat text blocks and a decision tree.

A page is cut at block-level tags.  Each block is described by its word count and link density, those of the
blocks before and after it, and whether it lies in an article or in a part that is named as page furniture.
A small table of labelled page layouts teaches the tree which blocks are main text.
"""

from __future__ import annotations

import html
import re
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.byte_text import slices
from tarn.sources.tables import read_table

#: Elements whose content is never text of the page.
_UNSEEN = "script|style|noscript|template|svg|math|iframe|object|title|select|textarea|button|canvas|audio|video"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^\"'>])*(?<=/)>"
    rf"|<(?P<unseen>{_UNSEEN})(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^\"'>])*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
#: Elements inside a line of text; all others end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset("article aside body div footer form header main menu nav section table ul ol dl dialog".split())
_FURNITURE = frozenset("aside dialog footer form header menu nav".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAMED = (
    "ads?|advert\\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|login|masthead|menu"
    "|modal|nav(?:bar|igation|links?|menu)?|newsletter|notice|pager|popup|promo\\w*|related|replies|search|share|sharing|sidebar"
    "|social|sponsor\\w*|subscribe|toolbar|widget"
)
_FURNITURE_NAMES = re.compile(rf"(?<![a-z])(?:{_NAMED})(?![a-z])", re.I)
#: Names that leave no doubt inside an article, where "related-work" may be a chapter and "related-posts" a list of links.
_CERTAIN_NAMES = re.compile(rf"(?<![\w-])(?:{_NAMED})(?![\w-])|(?<![a-z])(?:ads?|comments?|disqus|replies)(?![a-z])", re.I)
#: Names that tell what a layout has or lacks, not what the element is.
_MODIFIERS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][\w-]*", re.I)
#: Parts whose articles are comments or teasers.
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:comments?|complementary|disqus|related|replies)(?![a-z])|(?<![\w-])sidebar(?![\w-])", re.I
)


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    article: bool
    furniture: bool


class Part(NamedTuple):
    """An open container; ``form`` is the number of blocks before it if it is a form, or -1."""

    tag: str
    article: bool
    furniture: bool
    aside: bool
    form: int


def _mark_forms(blocks: list[Block], forms: list[tuple[int, int, bool]]) -> None:
    """Mark what lies in forms as furniture, but not in a form with most of the page's words.

    A form is given by its first block, the one after its last, and whether it lies in an article.
    """
    sums = [0, *accumulate(b.words for b in blocks)]
    for start, end, article in forms:
        wide = 2 * (sums[end] - sums[start]) > sums[-1]
        for k in range(start, end):
            if not blocks[k].article and not blocks[k].furniture:
                blocks[k] = blocks[k]._replace(article=wide and article, furniture=not wide)


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order; character references are decoded and white space is one space.

    An article is main text whatever surrounds it, except in comments and asides.  Parts of an article whose names only
    resemble those of page furniture get neither mark, so the tree judges them by word counts and link density.
    """
    blocks: list[Block] = []
    texts: list[str] = []
    forms: list[tuple[int, int, bool]] = []
    linked, links, stack = 0, 0, [Part("", False, False, False, -1)]

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(texts).split()):
            blocks.append(Block(text, text.count(" ") + 1, linked, stack[-1].article, stack[-1].furniture))
        texts.clear()
        linked = 0

    def leave(depth: int) -> None:
        forms.extend((p.form, len(blocks), stack[k - 1].article) for k, p in enumerate(stack) if k >= depth and p.form >= 0)
        del stack[depth:]

    for token in _TOKEN.finditer(page):
        tag = token["tag"]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                texts.append(html.unescape(token[0]))
                linked += len(texts[-1].split()) if links else 0
            continue
        tag, end = tag.lower(), bool(token["end"])
        if tag == "a":
            links = 0 if end else 1
        elif tag == "br":
            texts.append(" ")
        if tag in _INLINE:
            continue
        close()
        links = 0
        if tag not in _CONTAINERS:
            continue
        if end:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if depth:
                leave(depth)
        else:
            _, article, furniture, aside, _ = stack[-1]
            names = _MODIFIERS.sub("", " ".join(_NAMES.findall(token["attributes"]))) if token["attributes"] else ""
            form = -1
            named = bool(names and tag not in ("body", "article", "main") and _FURNITURE_NAMES.search(names))
            if tag in ("article", "main"):
                article, furniture = not aside, aside
            elif tag == "form" and not named:
                article, form = False, -1 if any(p.form >= 0 for p in stack) else len(blocks)  # forms do not nest
            elif named and article and tag not in _FURNITURE and not _CERTAIN_NAMES.search(names):
                article = False  # word counts and links decide
            elif named or (tag in _FURNITURE and not (tag == "header" and article)):
                article, furniture = False, True
                aside = aside or tag == "aside" or bool(_ASIDE_NAMES.search(names))
            stack.append(Part(tag, article, furniture, aside, form))
    close()
    leave(1)
    _mark_forms(blocks, forms)
    return blocks


#: Labelled page layouts.  A block is "words/linked words", after ``+`` if it is main text; ``a`` marks a block in
#: an article and ``f`` one in a part named as page furniture.
LABELLED_PAGES = """
1/1f 1/1f 2/2f 1/1f 14/0f +8/0a +60/0a +5/0a +120/4a +1/0a +33/0a 9/0f
3/3f 2/2f +6/0a +2/0a +1/0a 40/0f 12/0f
1/1f 1/1f 25/0f +9/0a +9/9a +80/2a +45/0a 60/0f 35/0f 20/2f
+12/0a +3/0a +150/0a 7/0f
2/2 3/3 2/2 +9/0 +70/1 +55/0 +12/0 +90/6 4/4 5/5 3/2
1/1 1/1 1/1 1/1 +7/0 +40/0 +38/2 +15/0 +64/0 3/3 2/2 6/0
4/0 2/2 2/2 +11/0 +48/3 +130/0 +8/0 +75/0 10/8 12/9 4/4 5/0
+10/0 +35/0 +22/0 +51/1 2/2 2/2
+5/0 +200/0
+30/0
6/6 7/7 9/9 8/8 5/5 3/3
18/0f 30/0f 5/5f 90/0f 45/1f
1/1f 3/1f +2/0a +18/18a +4/0a +26/0a 4/2f 100/0f
"""


def features(pages: list[list[tuple[int, int, bool, bool]]]) -> np.ndarray:
    """A row for each block: word counts and link densities of itself and its neighbours, then its two marks."""
    rows = []
    for blocks in pages:
        values = np.zeros((len(blocks) + 2, 4))
        for k, (words, linked, article, furniture) in enumerate(blocks, 1):
            values[k] = words, linked / words, article, furniture
        rows.append(np.hstack([values[1:-1, :2], values[:-2, :2], values[2:, :2], values[1:-1, 2:]]))
    return np.concatenate(rows) if rows else np.zeros((0, 8))


Tree = tuple[int, float, "Tree | bool", "Tree | bool"] | bool


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Tree:
    """A tree of ``(feature, limit, branch up to the limit, branch above it)``, split where impurity falls most."""
    best, split = y.mean() * (1 - y.mean()) * len(y) - 1e-9, None
    for k in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, k])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = y[x[:, k] <= limit], y[x[:, k] > limit]
            impurity = sum(s.mean() * (1 - s.mean()) * len(s) for s in sides)
            if impurity < best:
                best, split = impurity, (k, float(limit))
    if split is None:
        return bool(y.mean() >= 0.5)
    low = x[:, split[0]] <= split[1]
    return *split, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def decide(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The tree's verdict for each row."""
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, limit, low, high = tree
    return np.where(x[:, feature] <= limit, decide(low, x), decide(high, x))


@cache
def block_tree() -> Tree:
    """The tree learned from ``LABELLED_PAGES``."""
    pages, labels = [], []
    for line in LABELLED_PAGES.split("\n"):
        found = re.findall(r"(\+?)(\d+)/(\d+)([af]?)", line)
        pages.append([(int(n), int(linked), mark == "a", mark == "f") for _, n, linked, mark in found])
        labels += [bool(main) for main, *_ in found]
    return grow_tree(features(pages), np.array(labels))


def main_text(page: Column) -> Column:
    """Main text blocks of each whole page in page order, one a line; empty for null pages and pages without any."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        texts = []
        for part in slices(pages):
            found = [text_blocks(page) for page in part.to_pylist()]
            kept = iter(decide(block_tree(), features([[b[1:] for b in blocks] for blocks in found])).tolist())
            texts += ["\n".join([b.text for b in blocks if next(kept)]) for blocks in found]
        return pa.array(texts, pa.string())

    return extracted(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages: DataFrame = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
