"""Main text of web pages: flat text blocks classified by a decision tree.

A page is read as a flat list of text blocks. Each is described by its number
of words, the share of them in links, the same of its neighbours, and what the
markup says about where it stands. A decision tree grown from a small labelled
table tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.session import ship_package

#: Elements whose content is never text of the page.
SKIPPED = frozenset("head script style noscript template iframe object svg math canvas audio video".split())

#: Elements that a visitor fills in or presses.
CONTROLS = frozenset("form button select textarea option fieldset dialog".split())

#: Elements that hold what surrounds an article.
AROUND = frozenset("nav header footer aside menu".split()) | CONTROLS

#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Names in ``class``, ``id`` or ``role`` of what surrounds an article.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent"
    r"|disqus|footer|login|masthead|menu|modal|nav\w*|newsletter|notices?|pager|pagination|popup"
    r"|promo\w*|related|replies|sidebar|signup|skip|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Names of small parts around an article that its own sections can have too.
UNCERTAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:disclaimer|form|reply|search|share|sharing|social|tags)(?:$|[\s_-])", re.IGNORECASE)

#: Names of what holds an article.
ARTICLE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:article|articlebody|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.IGNORECASE
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[a-zA-Z/][^>]*>"  # a quote in it never closes
    r"|<[a-zA-Z/][^<]*\Z",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)


@dataclass
class Block:
    """A run of text: its words, those of them in links, and where it stands.

    ``around``: 2 inside a part that surrounds an article, 1 if only an uncertain
    name says so. ``article``: inside an article.
    """

    text: str
    words: int
    linked: int
    around: int
    article: bool


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded.

    Unclosed elements end with their parent. A tag that the page breaks off in
    is left out.
    """
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    # Each open element: its name, and around and article inside it.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    depth_of_link = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            linked = len(html.unescape("".join(links)).split())
            found.append(Block(text, text.count(" ") + 1, linked, stack[-1][1], stack[-1][2]))
        parts.clear()
        links.clear()

    at, end = 0, len(page)
    while at < end:
        tag = _TOKEN.search(page, at)
        piece = page[at : tag.start()] if tag else page[at:]
        if piece:
            parts.append(piece)
            if depth_of_link:
                links.append(piece + " ")
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = bool(tag[1]), (tag[2] or "").lower(), tag[3]
        if not name and (broken := re.match(r"<(/?)([a-zA-Z][^\s/>]*)", tag[0])):
            closing, name, attributes = bool(broken[1]), broken[2].lower(), ""
            if tag[0][-1] != ">":
                continue
        if not name:
            continue
        if name == "a":
            depth_of_link = 0 if closing else 1
        if name in SKIPPED and not closing:
            close_block()
            stop = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else _after_unclosed(name, page, at)
            continue
        # Within an inline element that is left out, others are followed to find its end.
        if name in INLINE and stack[-1][0] not in INLINE and (closing or not attributes or name == "a"):
            continue
        if name not in INLINE:
            close_block()
            depth_of_link = 0
        if name in VOID:
            continue
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if name in INLINE and stack[k][0] not in INLINE:
                    break
                if stack[k][0] == name:
                    if stack[k][1] != stack[k - 1][1]:
                        close_block()
                    del stack[k:]
                    break
            continue
        _, around, article = stack[-1]
        if attributes:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
            certain = AROUND_NAMES.search(names) or _HIDDEN.search(attributes)
            inside = 2 if certain else 1 if UNCERTAIN_NAMES.search(names) else 0
            named = bool(ARTICLE_NAMES.search(names)) and not inside
        else:
            inside, named = 0, False
        if name in INLINE:
            if inside == 2 and around < 2:
                close_block()
                stack.append((name, 2, article))
            elif stack[-1][0] in INLINE:
                stack.append((name, around, article))
            continue
        # A header within an article holds its title.
        if name in AROUND and not (name == "header" and article):
            inside = 2
        if name == "p" and stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
            stack.pop()
            _, around, article = stack[-1]
        if name in ("html", "body"):
            inside, named = 0, False
        stack.append((name, max(around, inside), article or named or name in ("article", "main")))
    close_block()
    return found


def _after_unclosed(name: str, page: str, at: int) -> int:
    """Where reading goes on after an element to skip that never ends: at the body after a head, else nowhere."""
    body = re.compile(r"<body\b", re.IGNORECASE).search(page, at) if name == "head" else None
    return body.start() if body else len(page)


#: Columns of ``LABELLED`` before the answer: the block's words and percentage of them in links, the same for the
#: block before and the block after, the words of the whole run of text that it belongs to, and where it stands.
FEATURES = (
    "words", "linked", "words before", "linked before", "words after", "linked after", "run", "around", "article",
)

#: Blocks labelled by hand, 1 for article text; made up to show what pages have.
LABELLED = (
    # Navigation, sidebars, adverts and footers that the markup names, also within articles.
    (1, 100, 0, 0, 1, 100, 0, 2, 0, 0),
    (4, 100, 3, 100, 5, 100, 0, 2, 0, 0),
    (12, 0, 1, 100, 9, 0, 21, 2, 0, 0),
    (60, 0, 5, 100, 80, 0, 140, 2, 0, 0),
    (35, 5, 120, 0, 2, 100, 155, 2, 1, 0),
    (8, 0, 45, 0, 50, 0, 103, 2, 1, 0),
    (90, 2, 40, 0, 30, 0, 160, 2, 1, 0),
    (20, 0, 70, 0, 0, 0, 90, 2, 0, 0),
    # Titles, paragraphs and lists of articles, short ones and linked ones too.
    (6, 0, 15, 0, 80, 0, 101, 0, 1, 1),
    (80, 0, 6, 0, 60, 0, 146, 0, 1, 1),
    (1, 0, 60, 0, 75, 0, 136, 0, 1, 1),
    (2, 0, 0, 0, 0, 0, 2, 0, 1, 1),
    (3, 100, 40, 0, 50, 0, 0, 0, 1, 1),
    (25, 30, 70, 10, 15, 60, 95, 0, 1, 1),
    (400, 1, 2, 0, 5, 100, 402, 0, 1, 1),
    (7, 0, 3, 100, 9, 0, 16, 0, 1, 1),
    (3, 0, 40, 0, 0, 0, 3, 0, 1, 1),
    (3, 0, 5, 100, 3, 0, 6, 0, 1, 1),
    (1, 0, 50, 0, 2, 100, 1, 0, 1, 1),
    (3, 0, 3, 0, 4, 100, 6, 0, 1, 1),
    (4, 0, 1, 100, 2, 100, 4, 0, 1, 1),
    (5, 10, 3, 100, 4, 100, 5, 0, 1, 1),
    # Pages whose markup says nothing: long text with few links is the article's, with its titles.
    (75, 2, 4, 0, 90, 1, 169, 0, 0, 1),
    (45, 0, 60, 0, 3, 100, 105, 0, 0, 1),
    (30, 10, 50, 0, 40, 5, 120, 0, 0, 1),
    (22, 0, 2, 100, 35, 0, 57, 0, 0, 1),
    (18, 5, 25, 0, 30, 0, 73, 0, 0, 1),
    (5, 0, 2, 100, 70, 0, 75, 0, 0, 1),
    (8, 0, 60, 0, 55, 0, 123, 0, 0, 1),
    (6, 0, 40, 5, 90, 0, 136, 0, 0, 1),
    (3, 0, 80, 0, 45, 0, 128, 0, 0, 1),
    # Short articles, and short ends of long ones.
    (2, 0, 0, 0, 3, 0, 9, 0, 0, 1),
    (3, 0, 2, 0, 4, 0, 9, 0, 0, 1),
    (4, 0, 3, 0, 0, 0, 9, 0, 0, 1),
    (5, 0, 4, 100, 12, 0, 27, 0, 0, 1),
    (10, 0, 12, 0, 0, 0, 27, 0, 0, 1),
    (3, 0, 60, 0, 2, 100, 63, 0, 0, 1),
    (9, 0, 3, 100, 2, 100, 9, 0, 0, 1),
    # Sections whose name could also be that of a search box or of buttons to share, and such boxes.
    (2, 0, 30, 0, 40, 0, 42, 1, 1, 1),
    (40, 0, 2, 0, 0, 0, 42, 1, 1, 1),
    (8, 0, 50, 0, 0, 0, 8, 1, 1, 1),
    (2, 0, 60, 0, 0, 0, 2, 1, 1, 0),
    (3, 100, 80, 0, 3, 100, 0, 1, 1, 0),
    (1, 0, 3, 100, 40, 0, 1, 1, 0, 0),
    (4, 100, 3, 100, 40, 0, 0, 1, 0, 0),
    # Elsewhere, single short lines and link lists are not.
    (1, 100, 1, 100, 1, 100, 0, 0, 0, 0),
    (2, 100, 60, 0, 2, 100, 0, 0, 0, 0),
    (10, 80, 4, 100, 12, 75, 0, 0, 0, 0),
    (40, 90, 5, 100, 3, 100, 0, 0, 0, 0),
    (30, 70, 90, 0, 4, 100, 0, 0, 0, 0),
    (4, 0, 3, 100, 2, 100, 4, 0, 0, 0),
    (2, 0, 1, 0, 1, 0, 4, 0, 0, 0),
    (3, 0, 3, 100, 2, 0, 5, 0, 0, 0),
    (5, 20, 3, 100, 0, 0, 5, 0, 0, 0),
)


@dataclass
class Node:
    """A split at ``feature <= limit``, or a leaf with an ``answer``."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> Node:
    """A decision tree that splits where the Gini impurity falls most."""
    node = Node(bool(2 * y.sum() >= len(y)))
    if not depth or y.min() == y.max():
        return node

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    splits = []
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            splits.append((impurity(y[low]) + impurity(y[~low]), -feature, limit))
    if splits:
        _, feature, limit = min(splits)
        low = x[:, -feature] <= limit
        node.feature, node.limit = -feature, float(limit)
        node.low, node.high = grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)
    return node


_table = np.array(LABELLED, dtype=float)
TREE = grow_tree(_table[:, :-1], _table[:, -1])


def is_article(values: tuple, node: Node = TREE) -> bool:
    """The tree's answer for one block's features."""
    while node.feature >= 0:
        node = node.low if values[node.feature] <= node.limit else node.high
    return node.answer


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by one space; empty for NULL and for pages without one."""
    found = blocks_of(page or "")
    sizes = [(0, 0.0), *((b.words, 100 * min(1, b.linked / b.words)) for b in found), (0, 0.0)]
    runs: list[int] = []
    for (linked, _), group in groupby(zip(found, sizes[1:-1], strict=True), lambda x: (x[1][1] >= 50, x[0].around)):
        words = [size for _, (size, _) in group]
        runs += [0 if linked else sum(words)] * len(words)
    return " ".join(
        b.text
        for k, (b, run) in enumerate(zip(found, runs, strict=True), 1)
        if is_article((*sizes[k], *sizes[k - 1], *sizes[k + 1], run, b.around, b.article))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page, from the whole of its ``html``.

    A NULL or empty page has an empty text. Equal rows are handled one by one,
    and an empty table gives an empty result.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"]
            )

    read = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return read.mapInArrow(run, "page_id bigint, url string, text string").withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
