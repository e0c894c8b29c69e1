"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a sequence of text blocks.  Each block has a cost for being called
content and one for being called boilerplate, from weighted signs in its markup
and text; they are the capacities towards the two terminals.  Neighbouring
blocks, and blocks close in the document tree, are tied by smoothness edges.
The minimum cut, found by augmenting paths, is the cheapest labelling.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.tables import table

#: Elements that never hold visible text of the page.
SILENT = frozenset("script style noscript template head title svg math iframe object canvas audio video textarea select option datalist".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that a start tag of the same kind closes when no end tag did.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Log-odds of being content that an enclosing element adds.
ELEMENTS = {
    "article": 6.0, "main": 5.0, "blockquote": 0.5, "pre": 0.5, "h1": 0.5, "h2": 0.3, "h3": 0.3, "p": 1.0,
    "nav": -9.0, "footer": -9.0, "header": -5.0, "aside": -9.0, "form": -9.0, "button": -9.0, "menu": -9.0, "dialog": -9.0,
    "li": -0.3,
}
#: The same for words in an element's class, id or role.
NAMES = {
    -9.0: "nav navbar navigation menu menubar breadcrumb breadcrumbs footer sidebar side aside widget ad ads advert adverts advertisement "
          "banner promo promotion sponsor sponsored cookie cookies consent notice notices alert popup modal dialog overlay newsletter "
          "subscribe subscription signup login share sharing social related recommended comment comments disqus reply replies respond "
          "pagination pager toolbar copyright disclaimer legal complementary contentinfo search hidden masthead",
    3.0: "article content post entry story main body text",
}
_WEIGHT = {name: weight for weight, names in NAMES.items() for name in names.split()}
#: Words of class names that tell a layout or a state, as in "has-sidebar", not what the element holds.
STATES = frozenset("has no not with without enabled disabled".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"\s+")

#: Capacity between blocks that follow each other, and between blocks of one parent.
ADJACENT, SIBLINGS = 0.6, 0.6


def _name_weight(value: str) -> float:
    """What the names in a class, id or role say: the worst sign, or the best one if none is bad."""
    signs = [0.0]
    for name in value.split():
        words = [x.lower() for x in _NAME.findall(name)]
        if STATES.isdisjoint(words):
            signs += [_WEIGHT.get(x, 0.0) for x in words]
    return min(signs) or max(signs)


class Blocks(HTMLParser):
    """Collects (text, cost difference, parent, letters in links) of every block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, float, int, int]] = []
        self._open: list[tuple[str, float, bool, int]] = [("", 0.0, False, 0)]  # tag, summed weight, silent, number
        self._text: list[str] = []
        self._linked = self._links = self._count = 0

    def _close_block(self) -> None:
        if self._text:
            text = _SPACE.sub(" ", "".join(self._text)).strip()
            if text:
                place = next(x for x in reversed(self._open) if x[0] not in INLINE)
                self.found.append((text, place[1], self._parent(), self._linked))
            self._text, self._linked = [], 0

    def _parent(self) -> int:
        return next(islice((x[3] for x in reversed(self._open) if x[0] not in INLINE), 1, None), 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            self._end_open(tag)
        _, weight, silent, _ = self._open[-1]
        weight += ELEMENTS.get(tag, 0.0)
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                if tag not in ("html", "body"):  # theirs describe the whole page
                    weight += _name_weight(value)
            elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and _HIDDEN.search(value):
                silent = True
        self._count += 1
        self._open.append((tag, weight, silent or tag in SILENT, self._count))
        self._links += tag == "a"

    def _end_open(self, tag: str) -> None:
        """Close an element of this kind that is still open in the innermost container."""
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                self._links -= sum(x[0] == "a" for x in self._open[k:])
                del self._open[k:]
                return
            if self._open[k][0] not in INLINE and self._open[k][0] not in SELF_CLOSING or self._open[k][0] in ("td", "th"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._close_block()
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                self._links -= sum(x[0] == "a" for x in self._open[k:])
                del self._open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)
            if self._links > 0:
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._close_block()


def lean(text: str, weight: float, linked: int) -> float:
    """Log-odds that a block is content, from its place, its length, its links and its sentence marks."""
    words = text.count(" ") + 1
    marks = min(sum(map(text.count, ".,;:!?")), 5)
    return weight - 1.2 + 0.7 * math.log(words) + 0.2 * marks - 4.0 * min(1.0, linked / len(text))


def cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: content) of least cost: the leans given up plus the capacities of edges between labels.

    Each block that leans to content sends its flow to the nearest blocks that
    take some.  What it reaches once none is left is content for good: no later
    flow can leave that part, so it is never searched again.
    """
    excess = list(leans)  # what flows through both terminals of a block has cancelled already
    links: list[dict[int, float]] = [{} for _ in leans]
    for a, b, capacity in edges:
        links[a][b] = links[a].get(b, 0.0) + capacity
        links[b][a] = links[b].get(a, 0.0) + capacity
    content, start = [False] * len(leans), 0
    while start < len(leans):
        if content[start] or excess[start] <= 1e-9:
            start += 1
            continue
        came, queue, end = {start: -1}, deque([start]), None
        while queue and end is None:
            a = queue.popleft()
            for b, capacity in links[a].items():
                if capacity > 1e-9 and b not in came and not content[b]:
                    came[b] = a
                    if excess[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            for k in came:
                content[k] = True
            continue
        path, at = [], end
        while came[at] >= 0:
            path.append((came[at], at))
            at = came[at]
        flow = min(excess[at], -excess[end], *(links[a][b] for a, b in path))
        excess[at] -= flow
        excess[end] += flow
        for a, b in path:
            links[a][b] -= flow
            links[b][a] += flow
    return content


def main_text(html: str) -> str:
    """The content blocks of a page in order, one per line; empty if there are none."""
    page = Blocks()
    page.feed(html)
    page.close()
    blocks, last, edges = page.found, {}, []
    for k, (_, _, parent, _) in enumerate(blocks):
        if k:
            edges.append((k - 1, k, ADJACENT))
        if parent in last:
            edges.append((last[parent], k, SIBLINGS))
        last[parent] = k
    labels = cut([lean(text, weight, linked) for text, weight, _, linked in blocks], edges)
    return "\n".join(block[0] for block, content in zip(blocks, labels) if content)


def extract(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html) as page_id, url, text and n_chars (code points of text).

    Null and empty pages give an empty text; markup that is broken or cut off
    is read as far as it goes; repeated rows are treated alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [main_text(x.as_py() or "") for x in part.column("html")]
                yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": texts, "n_chars": [len(x) for x in texts]})

    slim = pages.select("page_id", "url", "html")
    return slim.mapInArrow(run, f"page_id {dict(slim.dtypes)['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, folder, "pages"))
