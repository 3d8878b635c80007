"""Main text of web pages by composite text density.

Every block element gets its characters per tag, adjusted for how much of
them are links. Sums of the children's densities point at the element that
holds the article; the smallest density on the way from there up to the body
is the threshold that further parts of the article must reach. Headings next
to such parts are kept at any density, and so is all of an ``article`` or
``main`` element around the densest part. Elements that
never hold article text (menus, footers, adverts and the like) are left out
before anything is counted. Where only a class, id or role says so, and for
forms, which may wrap a whole page, an element stays if it holds an article or
the page's main heading, or most of the text of a page without an article
elsewhere. Articles among reader comments do not count.

Defined results: a null or empty page has empty text; unclosed and misnested
tags are closed as browsers do for paragraphs and list items; character
references are decoded; all white space becomes single spaces.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:=\s*+(?:\"[^\"]*+\"?|'[^']*+'?|[^\s>\"'][^\s>]*+)?|[^>=])*+)>?",
    re.S,
)  # quotes count only around a whole value
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

RAW = frozenset("script style textarea title noscript iframe xmp template".split())
"""Elements whose content is no markup, or no text of the page."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span "
    "strike strong sub sup time tt u var".split()
)

NOT_ARTICLE = frozenset("head nav footer aside button select svg canvas audio video object menu dialog".split())

NOT_ARTICLE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal "
    "newsletter subscribe nav navigation navbar menu breadcrumb breadcrumbs sidebar footer masthead comment comments "
    "disqus replies related share sharing social widget toolbar search login".split()
)
"""Words in a class, id or role that suggest that an element is no part of the article."""

COMMENT_NAMES = frozenset("comment comments disqus replies".split())
"""Words that suggest reader comments, each of which may be an ``article`` element."""

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Block:
    """A block element: counts of its whole subtree and its range of text pieces."""

    __slots__ = ("name", "parent", "children", "chars", "link_chars", "tags", "link_tags", "start", "end", "density", "sum", "best", "doubtful", "comments")

    def __init__(self, name: str, parent: _Block | None, start: int, doubtful: bool = False, comments: bool = False) -> None:
        self.doubtful, self.comments = doubtful, comments  # named like boilerplate, and like reader comments
        self.name, self.parent, self.children, self.start, self.end = name, parent, [], start, start
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.sum = 0.0
        self.best = self


def _suspicious_names(attributes: str) -> set[str]:
    """Words in an element's class, id or role that suggest boilerplate."""
    if not attributes:
        return set()
    words = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())}
    return words & NOT_ARTICLE_NAMES


def _parse(page: str) -> tuple[_Block, list[str]]:
    """Block tree of a page and its pieces of text in page order."""
    root = block = _Block("body", None, 0)
    pieces: list[str] = []
    open_tags: list[tuple[str, _Block | None]] = []  # name and, for a block element, the block around it
    open_at: defaultdict[str, list[int]] = defaultdict(list)  # depths in open_tags by name
    links = skipped = 0  # open links; depth of open_tags at which left-out content began, plus one
    at = 0

    def add(text: str) -> None:
        if text and not skipped:
            text = html.unescape(text)
            n = len(text) - text.count(" ")
            pieces.append(text)
            block.chars += n
            if links:
                block.link_chars += n

    def close(depth: int) -> None:
        nonlocal block, links, skipped
        while len(open_tags) > depth:
            name, around = open_tags.pop()
            open_at[name].pop()
            if skipped > len(open_tags):
                skipped = 0
            if name == "a":
                links -= 1
            if around is not None:
                pieces.append("" if name in INLINE else "\n")
                block.end = len(pieces)
                block = around

    def innermost(names: tuple[str, ...], within: tuple[str, ...] = ()) -> int:
        depth, limit = (max((open_at[n][-1] for n in some if open_at[n]), default=-1) for some in (names, within))
        return depth if depth > limit else -1

    while found := _TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            if (depth := innermost((name,))) >= 0:
                close(depth)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in ("html", "body"):
            continue
        if name not in INLINE and name not in VOID and (depth := innermost(("p",), ("table", "button"))) >= 0:
            close(depth)
        if name == "li" and (depth := innermost(("li",), ("ul", "ol"))) >= 0:
            close(depth)
        if not skipped:
            block.tags += 1
            if links or name == "a":
                block.link_tags += 1
        if name in VOID:
            add(" ")
            continue
        if not skipped and (name in NOT_ARTICLE or (name == "header" and innermost(("article", "main")) < 0)):
            skipped = len(open_tags) + 1
        suspicious = set() if skipped else _suspicious_names(attributes)
        doubtful = not skipped and (bool(suspicious) or name == "form")
        open_at[name].append(len(open_tags))
        if name == "a":
            links += 1
        if name in INLINE and not doubtful:
            open_tags.append((name, None))
        else:
            pieces.append("" if name in INLINE else "\n")
            inner = _Block(name, block, len(pieces), doubtful, bool(suspicious & COMMENT_NAMES))
            if not skipped:
                block.children.append(inner)
            open_tags.append((name, block))
            block = inner
    add(page[at:])
    close(0)
    root.end = len(pieces)
    return root, pieces


def _post_order(root: _Block) -> list[_Block]:
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting.extend(node.children)
    return order[::-1]


def _leave_out_boilerplate(root: _Block, pieces: list[str]) -> None:
    """Take elements named like boilerplate out of the tree, unless they hold the article."""
    blocks = _post_order(root)
    if not any(b.doubtful for b in blocks):
        return
    held: dict[_Block, tuple[int, int, int]] = {}  # unlinked characters, articles and main headings of each subtree
    for b in blocks:
        inner = [held[c] for c in b.children]
        article = b.name in ("article", "main") and not b.doubtful
        held[b] = (
            b.chars - b.link_chars + sum(x[0] for x in inner),
            0 if b.comments else article + sum(x[1] for x in inner),
            (b.name == "h1" and not b.doubtful) + sum(x[2] for x in inner),
        )
    chars, articles, _ = held[root]

    def stays(b: _Block) -> bool:
        if not b.doubtful or (b.name in ("article", "main") and not b.comments):
            return True
        own_chars, own_articles, own_headings = held[b]
        return own_articles > 0 or own_headings > 0 or (not articles and 2 * own_chars > chars)

    waiting = [root]
    while waiting:
        b = waiting.pop()
        for c in b.children:
            if not stays(c):
                pieces[c.start : c.end] = [""] * (c.end - c.start)
        b.children = [c for c in b.children if stays(c)]
        waiting.extend(b.children)


def _measure(root: _Block) -> list[_Block]:
    """Fill in subtree counts, densities, and for each block its subtree's best sum."""
    blocks = _post_order(root)
    for b in blocks:
        for c in b.children:
            b.chars += c.chars
            b.link_chars += c.link_chars
            b.tags += c.tags
            b.link_tags += c.link_tags
    link_share = root.link_chars / max(1, root.chars)
    for b in blocks:
        if b.chars:
            plain = max(1, b.chars - b.link_chars)
            base = math.log(b.chars / plain * b.link_chars + link_share * b.chars + math.e)
            ratio = b.chars / max(1, b.link_chars) * b.tags / max(1, b.link_tags)
            b.density = b.chars / b.tags * max(0.0, math.log(max(ratio, 1.0)) / base)
        b.sum = sum(c.density for c in b.children)
        b.best = max([b, *(c.best for c in b.children)], key=lambda x: x.sum)
    return blocks


def main_text(page: str | None) -> str:
    """The article text of one page."""
    if not page:
        return ""
    root, pieces = _parse(page)
    _leave_out_boilerplate(root, pieces)
    _measure(root)
    node, threshold, whole = root.best, math.inf, None
    while node is not None:
        if node.name == "article" or (node.name == "main" and whole is None):
            whole = node
        threshold = min(threshold, node.density)
        node = node.parent
    kept: list[tuple[int, int]] = []
    waiting = [root.best] if root.best is root else [root]
    while waiting:
        b = waiting.pop()
        if b is whole or b.name in HEADINGS:
            kept.append((b.start, b.end))
        elif b is b.best and b.density >= threshold and (b is not root or root.best is root):
            kept.append((b.start, b.end))
        else:
            qualified = [c for c in b.children if c.density >= threshold or c.name in HEADINGS]
            waiting.extend(qualified)
    return " ".join("".join("".join(pieces[a:b]) + "\n" for a, b in sorted(kept)).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html)."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.select("page_id", "url", texts(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
