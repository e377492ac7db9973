"""The main text of web pages, separated from boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.minimum_cut import source_side
from skytally.llm.staging import record_batch, small_slices

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>|\Z)", re.DOTALL)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW = frozenset("script style noscript template textarea title iframe svg select option button".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Evidence that a region is the article (above zero) or not, by tag and by parts of class, id and role names.
_REGIONS = dict(article=4.0, main=3.0, nav=-8.0, footer=-8.0, aside=-8.0, form=-8.0, header=-3.0, menu=-8.0, dialog=-8.0)
_REGION_NAMES = dict.fromkeys(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer footer login menu nav "
    "navigation newsletter notice pagination popup promo promoted related search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split(),
    -8.0,
) | dict(article=2.0, content=1.5, body=0.5, entry=1.0, post=1.0, story=1.0, text=0.5)


#: These name a region of their own even if it holds most of the page's text.
_NEVER_CONTENT = frozenset(("comment", "comments"))
#: After these, a name says what the region contains, not what it is.
_MENTIONS = frozenset("has with without no".split())
#: Part of a page's text that only an article's surroundings hold.
_LARGE = 1 / 3


class _Element:
    __slots__ = ("tag", "evidence", "doubtful", "held", "depth", "parent")

    def __init__(self, tag: str, evidence: tuple[float, float], parent: _Element | None):
        self.tag, self.parent, self.held = tag, parent, 0
        self.evidence, self.doubtful = evidence
        self.depth = parent.depth + 1 if parent else 0


def _region_evidence(tag: str, attributes: str) -> tuple[float, float]:
    """What tag and names say about a region, and what a part of a longer name says, which holds for small regions only."""
    evidence, doubtful = _REGIONS.get(tag, 0.0), 0.0
    for found in _NAMES.findall(attributes) if "=" in attributes and tag not in ("html", "body") else ():
        firm, loose = [0.0], [0.0]
        for name in "".join(found).split():
            parts = [part.lower() for part in _NAME_PART.findall(name)]
            if parts and parts[0] in _MENTIONS:
                continue
            for part in parts:
                value = _REGION_NAMES.get(part, 0.0)
                (firm if value > 0 or len(parts) == 1 or part in _NEVER_CONTENT else loose).append(value)
        evidence += min(firm) or (0.0 if min(loose) else max(firm))
        doubtful += 0.0 if min(firm) else min(loose)
    return evidence, doubtful


def text_blocks(html: str) -> list[tuple[str, int, _Element]]:
    """The page's runs of text between block tags: text, characters inside links, enclosing element."""
    blocks: list[tuple[str, int, _Element]] = []
    node = _Element("", (0.0, 0.0), None)
    parts: list[str] = []
    links = at = 0
    in_link = False

    def text_until(end: int) -> None:
        nonlocal links
        if end > at:
            piece = unescape(html[at:end])
            parts.append(piece)
            links += len(piece) if in_link else 0

    def close_block() -> None:
        nonlocal links
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append((text, links, node))
            parts.clear()
        links = 0

    while token := _TOKEN.search(html, at):
        text_until(token.start())
        at = token.end()
        if token[2] is None:
            continue
        closing, tag = bool(token[1]), token[2].lower()
        if not token[4]:
            break  # cut off inside a tag
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = False
        if tag in _VOID:
            continue
        if closing:
            opened = node
            while opened.parent and opened.tag != tag:
                opened = opened.parent
            node = opened.parent or node
        else:
            while tag in ("p", "li") and node.parent and node.tag in ("p", tag):
                node = node.parent
            node = _Element(tag, _region_evidence(tag, token[3]), node)
    else:
        text_until(len(html))
    close_block()
    return blocks


def _content_evidence(text: str, links: int, node: _Element, page: int) -> float:
    """How much the classifier believes that a block of a page with so much text is content; below zero: boilerplate."""
    words = text.count(" ") + 1
    evidence = -0.5 + min(words, 40) / 40 + 0.5 * (text[-1] in ".!?:;\"'")
    evidence += 0.5 * (node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre", "td"))
    regions = []
    while node:
        regions.append(node.evidence + (node.doubtful if node.held < _LARGE * page else 0.0))
        node = node.parent
    article = max(0.0, max(regions))
    return evidence + min(0.0, min(regions)) + article - (1 if article >= 2 else 4) * links / len(text)


def _distance(a: _Element, b: _Element) -> int:
    """Steps between two elements in the document tree."""
    steps = 0
    while a is not b:
        if a.depth < b.depth:
            a, b = b, a
        a = a.parent
        steps += 1
    return steps


def main_text(html: str, smoothness: float = 0.6) -> str:
    """The blocks on the content side of the minimum cut, joined by one space.

    The classifier's belief in either label is a block's capacity to source or
    sink.  Neighbouring blocks are tied together, the stronger the nearer they
    stand in the document tree, and so are successive children of one element.
    """
    blocks = text_blocks(html)
    page = sum(len(text) for text, _, _ in blocks)
    for text, _, node in blocks:
        while node:
            node.held += len(text)
            node = node.parent
    beliefs = [_content_evidence(*block, page) for block in blocks]
    edges = [(i, i + 1, smoothness / (1 + _distance(blocks[i][2], blocks[i + 1][2]))) for i in range(len(blocks) - 1)]
    latest: dict[int, int] = {}
    for i, (_, _, node) in enumerate(blocks):
        parent = id(node.parent)
        if latest.get(parent, i - 1) < i - 1:
            edges.append((latest[parent], i, smoothness / 2))
        latest[parent] = i
    content = source_side([max(0.0, x) for x in beliefs], [max(0.0, -x) for x in beliefs], edges)
    return " ".join(text for (text, _, _), keep in zip(blocks, content, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    A null or empty ``html``, or one without any article text, gives an empty
    text.  Repeated rows are treated row by row; other columns are ignored.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "html"):
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield record_batch(schema, [batch.column("page_id"), batch.column("url"), texts, [len(t) for t in texts]])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
