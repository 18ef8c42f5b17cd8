"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block-level tags. A linear classifier
gives each block a cost for being called content and one for being called
boilerplate. Neighbouring blocks, and blocks under one element, pay for being
called differently. The cheapest labelling of the whole page is a minimum cut
between the two labels, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The number of attributes is bounded, so that quotes which are never closed cost no more than their tag.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']{1,4096}|"[^"]{0,4096}"|'[^']{0,4096}'){0,200}+)>|<(/?)([a-zA-Z][^\s/>]*)()[^>]*>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is never text of the page.
_SILENT = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object", "canvas"}
# Those of them that run to the end of the page if they are not closed.
_UNTIL_CLOSED = {"script", "style", "title", "textarea"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "td", "th",
}
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
_BOILERPLATE_NAMES = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|menu\w*|nav\w*|breadcrumbs?|side|side-?bar\w*|footer|header|masthead|cookies?|consent|gdpr|notice"
    r"|popup|modal|overlay|comments?|commentlist|repl(?:y|ies)|respond|disqus\w*|shar(?:e|ing)|social|related|recommend\w*|newsletter|subscri\w+|login|signup"
    r"|widget\w*|pagination|pager|contentinfo|complementary|search|alert", re.I,
)
_CONTENT_NAMES = re.compile(r"article\w*|main|content|post|entry|story|body", re.I)
#: Parts of names that say nothing about what an element holds.
_PLAIN_NAMES = re.compile(r"site|page|list|area|section|box|wrap\w*|container|block|item|inner|outer|top|bottom|left|right|bar|links?|\d*", re.I)

# Weights of the classifier, in log-odds for content. Those of elements add up from the outermost to the innermost.
_ARTICLE, _BOILERPLATE, _FORM, _BAD_NAME, _GOOD_NAME = 4.0, -6.0, -4.0, -8.0, 1.5
_LEAST, _MOST = -8.0, 6.0
_OUTSIDE, _LENGTH, _LINKS, _BIAS = -4.0, 1.0, -4.0, -0.8
# Costs of calling two blocks differently; neighbours whose elements say different things pay less.
_ADJACENT, _SIBLING = 0.4, 0.8


@dataclass
class Block:
    """Text between two block-level tags. lean: what its elements say for content; parent and form: numbers of elements."""

    lean: float = 0.0
    article: bool = False
    parent: int = 0
    form: int = 0
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


@dataclass
class Element:
    """An open element; article, form: whether and in which one it lies."""

    tag: str = ""
    number: int = 0
    lean: float = 0.0
    article: bool = False
    form: int = 0


def _name_lean(attributes: str) -> float:
    """What the names of an element say for content; a name counts by the share of its parts that are known."""
    worst = best = 0.0
    for names in _NAMES.findall(attributes):
        for name in "".join(names).split():
            parts = [x for x in re.split(r"[-_]+", name) if not _PLAIN_NAMES.fullmatch(x)]
            if parts:
                worst = max(worst, sum(bool(_BOILERPLATE_NAMES.fullmatch(x)) for x in parts) / len(parts))
                best = max(best, sum(bool(_CONTENT_NAMES.fullmatch(x)) for x in parts) / len(parts))
    return _BAD_NAME * worst + _GOOD_NAME * best


def _inside(outer: Element, tag: str, attributes: str, number: int) -> Element:
    """The element that such a tag opens within outer."""
    names = _name_lean(attributes) if attributes and tag not in ("html", "body") else 0.0
    article = tag in ("article", "main") and names > _BAD_NAME / 2
    lean = outer.lean + names
    if article:
        lean += _ARTICLE
    elif tag in _BOILERPLATE_TAGS or (tag == "header" and not outer.article):
        lean += _BOILERPLATE
    elif tag == "form":
        lean += _FORM
    return Element(tag, number, min(_MOST, max(_LEAST, lean)), outer.article or article, number if tag == "form" else outer.form)


def blocks_of(html: str) -> list[Block]:
    """The page's blocks that have text, in page order."""
    open_elements = [Element()]
    blocks, at, count, links = [Block()], 0, 0, 0
    end_of_tags, unclosed = html.rfind(">") + 1, set()

    def start_block() -> None:
        if blocks[-1].pieces:
            blocks.append(Block())
        own, block = open_elements[-1], blocks[-1]
        block.lean, block.article, block.form = own.lean, own.article, own.form
        block.parent = open_elements[-2 if len(open_elements) > 1 else -1].number

    def add(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            blocks[-1].pieces.append(text)
            if links:
                blocks[-1].link_chars += len(text)

    while match := _TAG.search(html, at, end_of_tags):
        add(html[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1] or match[4], (match[2] or match[5] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in ("br", "td", "th"):
            add(" ")
        if tag in _INLINE:
            continue
        if tag in _SILENT:
            if not closing and not attributes.endswith("/") and tag not in unclosed:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at, end_of_tags)
                if end:
                    at = end.end()
                elif tag in _UNTIL_CLOSED:
                    at = len(html)
                    break
                else:
                    unclosed.add(tag)
            continue
        if closing:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].tag == tag:
                    del open_elements[depth:]
                    break
        else:
            if open_elements[-1].tag == "p" or open_elements[-1].tag in _ENDS_ITSELF.get(tag, ()):
                open_elements.pop()
            if tag not in _VOID:
                count += 1
                open_elements.append(_inside(open_elements[-1], tag, attributes, count))
        links = 0
        start_block()
    add(re.split(r"<[a-zA-Z/!]", html[at:], maxsplit=1)[0])  # a tag that the page's end cuts off is no text
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in blocks if b.text]


def costs(blocks: list[Block]) -> list[float]:
    """What calling each block boilerplate costs more than calling it content: the log-odds for content."""
    outside = _OUTSIDE if any(b.article for b in blocks) else 0.0
    in_form: dict[int, int] = {}
    for b in blocks:
        in_form[b.form] = in_form.get(b.form, 0) + len(b.text)
    out = []
    for b in blocks:
        odds = _BIAS + b.lean + (0.0 if b.article else outside)
        if b.form and 2 * in_form[b.form] > sum(in_form.values()):
            odds -= _FORM  # some sites put the whole page into a form
        odds += _LENGTH * log1p(b.text.count(" ") / 4) + _LINKS * min(1.0, b.link_chars / len(b.text))
        out.append(odds)
    return out


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the source's side of a minimum cut.

    gain: the node's capacity from the source, or to the sink if negative.
    edges: (node, node, capacity either way). Excess flows from each node to the
    nearest ones that can still drain it. What a node with excess left still
    reaches can drain nothing more: it is on the source's side for good.
    """
    near: list[dict[int, float]] = [{} for _ in gain]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    left, source_side = list(gain), [False] * len(gain)
    for start, excess in enumerate(gain):
        while excess > 0 and left[start] > 1e-9 and not source_side[start]:
            came, queue, drain = {start: start}, deque([start]), -1
            while queue and drain < 0:
                node = queue.popleft()
                for other, capacity in near[node].items():
                    if capacity > 1e-9 and other not in came and not source_side[other]:
                        came[other] = node
                        if left[other] < -1e-9:
                            drain = other
                            break
                        queue.append(other)
            if drain < 0:
                for node in came:
                    source_side[node] = True
                break
            path, node = [], drain
            while node != start:
                path.append((came[node], node))
                node = came[node]
            flow = min(left[start], -left[drain], *(near[a][b] for a, b in path))
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
            left[start] -= flow
            left[drain] += flow
    return source_side


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by blank lines; empty if there is none."""
    blocks = blocks_of(html or "")
    last_of: dict[int, int] = {}
    edges = []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, _ADJACENT / (1 + abs(blocks[i - 1].lean - block.lean))))
        if block.parent in last_of:
            edges.append((last_of[block.parent], i, _SIBLING))
        last_of[block.parent] = i
    content = minimum_cut(costs(blocks), edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, content, strict=True) if kept)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """pages with the main text in place of the html.

    Null and empty pages, and pages without an article, have an empty text.
    Character references are decoded; white space inside a block becomes one
    space. Repeated rows stay, an empty table stays empty, and a column that is
    already named like the result is replaced.
    """
    others = [c for c in pages.columns if c not in (html, out)]
    schema = pages.select(*others, F.lit("").alias(out)).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch[html]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, out])

    return pages.select(*others, html).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
