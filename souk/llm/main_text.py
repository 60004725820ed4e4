"""Main text of web pages by a tree-structured graphical model.

Every block element and every stretch of text of a page is a node that is
either main text or not.  A node's own traits (tag, class names, length, share
of linked text) speak for one of the two, and a potential between parent and
child lets neighbours agree.  Sum-product message passing, once from the
leaves to the root and once back, gives the exact marginal probability of each
node; stretches of text that are more likely main text than not are kept.

The potentials are counted from labelled pages.  All pages of a batch are one
forest and exchange messages level by level in array operations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from souk.llm.labelled_pages import LABELLED_PAGES

# Elements that run inside a line of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr label".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
_UNSEEN = set("script style noscript template head title svg math textarea select button iframe object".split())
# Elements that can stand in a head; any other one ends it.
_IN_HEAD = set("title style script noscript template base basefont bgsound link meta noframes".split())
# An element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDS = {"ul", "ol", "dl", "table"}
_BATCH_CHARACTERS = 4_000_000


class _Page(HTMLParser):
    """Nodes of one page: parent, traits and, for stretches of text, the text."""

    # Only these hold text that is not markup; an unclosed frame must not swallow the page.
    CDATA_CONTENT_ELEMENTS = ("script", "style")

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents: list[int] = [-1]
        self.traits: list[list[str]] = [["tag=html"]]
        self.texts: list[str | None] = [None]
        self.labels: list[bool] = [False]
        self.open = [("html", 0)]
        self.run: list[str] = []
        self.linked = 0
        self.links = 0
        self.unseen: list[tuple[str, int]] = []  # open unseen elements and how many others are open around them
        self.feed(html)
        self.close()
        self._end_run()

    def _node(self, traits: list[str], text: str | None, label: bool | None) -> int:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.traits.append(traits)
        self.texts.append(text)
        self.labels.append(self.labels[parent] if label is None else label)
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self._node(
                [
                    f"size={min(len(text).bit_length(), 9)}",
                    f"linked={round(4 * min(self.linked / len(text), 1))}",
                    f"sentence={text[-1] in '.!?:'}",
                ],
                text,
                None,
            )
        self.run, self.linked = [], 0

    def _close(self, at: int) -> None:
        """Close the open elements from number ``at`` on, with the unseen ones inside them."""
        del self.open[at:]
        while self.unseen and self.unseen[-1][1] > at:
            self.unseen.pop()

    def _end_head(self, tag: str | None) -> None:
        """End a head left open before ``tag``, or before text, that cannot stand in it."""
        if self.unseen and self.unseen[0][0] == "head" and (tag == "body" or len(self.unseen) == 1 and tag not in _IN_HEAD):
            self.unseen.clear()

    def _ends_paragraph(self, tag: str) -> bool:
        """Blocks end an open paragraph, but not from inside an unseen element that began in it."""
        if self.open[-1][0] != "p":
            return False
        inside = self.unseen and self.unseen[-1][1] == len(self.open)
        return not inside or tag == "p" and self.unseen[-1][0] in ("button", "select")

    def handle_starttag(self, tag, attrs):
        self._end_head(tag)
        if tag in _UNSEEN:
            self.unseen.append((tag, len(self.open)))
            return
        if tag == "a":
            self.links += 1
        if tag in _INLINE:
            return
        if tag in _VOID:
            self.run.append(" ")
            return
        self._end_run()
        if self._ends_paragraph(tag):
            self._close(len(self.open) - 1)
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in _HOLDS or tag not in _ENDS:
                break
            if self.open[at][0] in _ENDS[tag]:
                self._close(at)
                break
        if tag in ("html", "body") and len(self.open) == 1 and tag == "html":
            return
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower()
        label = True if "data-main" in named else False if "data-rest" in named else None
        traits = [f"tag={tag}", *{f"name={n}" for n in re.findall(r"[a-z]+", names)}]
        self.open.append((tag, self._node(traits, None, label)))

    def handle_endtag(self, tag):
        if tag in _UNSEEN:
            for at in range(len(self.unseen) - 1, -1, -1):
                if self.unseen[at][0] == tag:
                    del self.unseen[at:]
                    break
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in _INLINE and tag not in _VOID:
            self._end_run()
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    self._close(at)
                    break

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID:
            self.run.append(" ")

    def handle_data(self, data):
        if data.strip():
            self._end_head(None)
        if not self.unseen:
            self.run.append(data)
            if self.links:
                self.linked += len(data)


class ContentModel:
    """Log potentials of traits and of parent-child pairs, counted from labelled pages."""

    def __init__(self, labelled: Iterable[str] = LABELLED_PAGES):
        traits: tuple[Counter, Counter] = (Counter(), Counter())
        pairs = np.ones((2, 2))
        nodes = np.ones(2)
        for html in labelled:
            page = _Page(html)
            for node, label in enumerate(page.labels):
                nodes[int(label)] += 1
                traits[int(label)].update(page.traits[node])
                if page.parents[node] >= 0:
                    pairs[int(page.labels[page.parents[node]]), int(label)] += 1
        self.pairs = pairs / pairs.sum(axis=1, keepdims=True)
        self.weights = {
            t: np.log([(traits[x][t] + 0.5) / (nodes[x] + 1) for x in (0, 1)]) for t in {*traits[0], *traits[1]}
        }

    def marginals(self, pages: list[_Page]) -> np.ndarray:
        """Probability of being main text for the nodes of all pages, one after another."""
        sizes = np.array([len(p.parents) for p in pages])
        shift = np.repeat(np.cumsum(sizes) - sizes, sizes)
        parents = np.concatenate([p.parents for p in pages]).astype(np.int64)
        roots = parents < 0
        parents = np.where(roots, -1, parents + shift)
        none = np.zeros(2)
        own = np.array([sum((self.weights.get(t, none) for t in ts), none) for p in pages for ts in p.traits])
        depth = np.zeros(len(parents), dtype=np.int64)
        for node in np.flatnonzero(~roots).tolist():  # parents come before their children
            depth[node] = depth[parents[node]] + 1
        levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])

        def passed(belief: np.ndarray, potential: np.ndarray) -> np.ndarray:
            top = belief.max(axis=1, keepdims=True)
            return np.log(np.exp(belief - top) @ potential) + top

        upward = np.zeros_like(own)  # message of each node to its parent
        below = own.copy()  # own traits and the messages of the children
        for level in levels[:0:-1]:
            upward[level] = passed(below[level], self.pairs.T)
            np.add.at(below, parents[level], upward[level])
        whole = below.copy()
        for level in levels[1:]:
            above = whole[parents[level]] - upward[level]
            whole[level] += passed(above, self.pairs)
        return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -700, 700)))

    def extract(self, htmls: list[str]) -> list[str]:
        """Main text of each page: its blocks in page order, parted by empty lines."""
        pages = [_Page(html) for html in htmls]
        if not pages:
            return []
        likely = self.marginals(pages) >= 0.5
        out, at = [], 0
        for page in pages:
            kept = likely[at : at + len(page.texts)]
            out.append("\n\n".join(t for t, main in zip(page.texts, kept) if t and main))
            at += len(page.texts)
        return out


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Main text of every page.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    ``page_id``, ``url``, ``text`` and ``n_chars``, its number of code points.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line.  A NULL or empty page, or
    one without main text, has an empty text; broken markup is read as far as
    it goes.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or ContentModel())
    types = dict(pages.dtypes)
    schema = f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            held: list[str] = []
            size = 0
            for value in batch.column(2):
                held.append(value.as_py() or "")
                size += len(held[-1])
                if size > _BATCH_CHARACTERS:
                    texts += shared.value.extract(held)
                    held, size = [], 0
            texts += shared.value.extract(held)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
