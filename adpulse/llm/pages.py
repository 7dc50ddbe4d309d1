"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters for each tag inside it, lowered by the share
that stands in links. The element whose children's densities add up to the most is the core of the
text. The lowest density on the way from the body to the core is the threshold for the other parts:
those above it belong to the text too. Elements that say what they are (menus, forms, adverts,
reader comments and so on) are left out before anything is counted.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Attributes up to the end of the tag. A tag that never ends takes the rest of the page, as in browsers.
_ATTRIBUTES = r"""(?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_RAW = "(?:script|style|title|textarea|iframe|xmp|noembed|noframes)(?=[\\s/>])"
#: Comments, elements whose content is no markup, tags, and declarations; anything else is text.
_MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    rf"|<{_RAW}{_ATTRIBUTES}(?:>.*?(?:</{_RAW}[^>]*(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMING = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em embed font i img ins kbd label mark q rp rt ruby s samp "
    "small source span strike strong sub sup time track tt u var wbr".split()
)
#: An opening tag ends the open elements of its row, unless one of the second set stands between.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
#: Elements that never hold the text of an article.
APART = frozenset("head nav aside footer form button select noscript template svg canvas object audio video menu dialog".split())
ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert menu menubar form".split())
#: Words in an element's class or id that tell the same.
NAMED = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe "
    "subscription signup login share sharing social related widget pagination pager toolbar".split()
)
COMMENTS = frozenset("comment comments disqus respond replies reply".split())
HEADER = frozenset("header masthead".split())
#: A header with one of these words is the article's own.
OWN_HEADER = frozenset("article content entry main post story".split())
WHOLE, HEADINGS = ("article", "main"), frozenset("h1 h2 h3 h4 h5 h6".split())


class _Page:
    """The elements of a page in the order they open, and its texts with the ends of blocks between them."""

    def __init__(self, html: str):
        self.parent, self.name, self.words, self.texts = [0], ["body"], [frozenset()], []
        self.stack, at = [0], 0
        #: Places of the open elements in the stack by name, and under None those of all blocks.
        self.open = defaultdict(list)
        for tag in _MARKUP.finditer(html):
            if tag.start() > at:
                self.texts.append((self.stack[-1], unescape(html[at : tag.start()])))
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if name not in INLINE:
                self.texts.append((0, None))
            elif name == "br":
                self.texts.append((self.stack[-1], " "))
            if tag[1]:
                self._end_tag(name)
            elif name not in ("html", "body"):
                self._start_tag(name, tag[3])
        if at < len(html):
            self.texts.append((self.stack[-1], unescape(html[at:])))

    def _last(self, *names: str | None) -> int:
        return max(self.open[n][-1] if self.open[n] else 0 for n in names)

    def _close(self, place: int) -> None:
        """Closes the element at a place of the stack and all in it."""
        while len(self.stack) > place:
            name = self.name[self.stack.pop()]
            self.open[name].pop()
            if name not in INLINE:
                self.open[None].pop()

    def _start_tag(self, name: str, attributes: str) -> None:
        ended = [ENDS[name]] if name in ENDS else []
        if name not in INLINE:
            ended.append((("p",), ("table", "td", "th", "button", "object")))
        elif name == "a":
            ended.append((("a",), ("table", "td", "th")))
        for names, walls in ended:
            wall = self._last(*walls)
            inside = [self.open[n][bisect_right(self.open[n], wall)] for n in names if self.open[n] and self.open[n][-1] > wall]
            if inside:
                self._close(min(inside))
        self.parent.append(self.stack[-1])
        self.name.append(name)
        self.words.append(_named(attributes) if "=" in attributes or "hidden" in attributes else frozenset())
        if name not in VOID:
            self.open[name].append(len(self.stack))
            if name not in INLINE:
                self.open[None].append(len(self.stack))
            self.stack.append(len(self.name) - 1)

    def _end_tag(self, name: str) -> None:
        # The end of an inline element or paragraph leaves the blocks around it open, and no end but its own leaves a table.
        if name in INLINE or name == "p":
            wall = max(self._last(None) - (name == "p"), 0)
        else:
            wall = 0 if name in ("table", "tr", "td", "th") else self._last("table", "td", "th")
        if self._last(name) > wall:
            self._close(self._last(name))


def _named(attributes: str) -> frozenset[str]:
    words = set()
    for key, value in _NAMING.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden":
            words.add("=hidden")
        elif key == "role":
            words.update("=" + role for role in value.lower().split())
        else:
            words.update(word.lower() for word in _WORDS.findall(value))
    return frozenset(words)


def _left_out(page: _Page) -> list[bool]:
    """Which elements are, or lie in, something other than the article."""
    size = len(page.name)
    whole, title = [n in WHOLE for n in page.name], [n == "h1" for n in page.name]
    for i in range(size - 1, 0, -1):
        whole[page.parent[i]] |= whole[i]
        title[page.parent[i]] |= title[i]
    out, within = [False] * size, [False] * size
    for i in range(1, size):
        up, name, words = page.parent[i], page.name[i], page.words[i]
        within[i] = within[up] or name in WHOLE
        if out[up] or name in APART and not (name == "form" and (whole[i] or title[i])):
            out[i] = True
        elif name == "header" or words:
            heads = (name == "header" or words & HEADER) and not within[i] and not words & OWN_HEADER
            roles = "=hidden" in words or any("=" + role in words for role in ROLES)
            named = words & COMMENTS and name not in ("main",) or words & NAMED and name not in WHOLE
            out[i] = bool(heads and not whole[i] or (roles or named) and not whole[i] and not title[i] or name == "article" and words & COMMENTS)
    return out


def _densities(page: _Page, out: list[bool]) -> tuple[list[float], list[float]]:
    """Composite density of every element, and the sum of its children's."""
    size = len(page.name)
    chars, tags, link_chars, links = [0] * size, [0] * size, [0] * size, [0] * size
    linked = [False] * size
    for i in range(1, size):
        linked[i] = linked[page.parent[i]] or page.name[i] == "a"
    for i, text in page.texts:
        if text and not out[i]:
            length = len(text.strip())
            chars[i] += length
            link_chars[i] += length * linked[i]
    for i in range(size - 1, 0, -1):
        if not out[i]:
            up = page.parent[i]
            chars[up] += chars[i]
            tags[up] += tags[i] + 1
            link_chars[up] += link_chars[i]
            links[up] += links[i] + (page.name[i] == "a")
    share = link_chars[0] / max(chars[0], 1)
    density, total = [0.0] * size, [0.0] * size
    for i in range(size - 1, -1, -1):
        if chars[i] and not out[i]:
            c, t, lc = chars[i], max(tags[i], 1), max(link_chars[i], 1)
            base = log(log(c / max(c - lc, 1) * lc + share * c + e))
            density[i] = c / t * log(max(c / lc * t / max(links[i], 1), 1)) / base
        if i:
            total[page.parent[i]] += density[i]
    return density, total


def _article(page: _Page, out: list[bool]) -> list[bool]:
    """Which elements hold the main text."""
    size = len(page.name)
    density, total = _densities(page, out)
    # The densest element at or below each one, by the sum over its children; a leaf counts with its own.
    weight = [max(total[i], density[i]) for i in range(size)]
    best = list(range(size))
    for i in range(size - 1, 0, -1):
        up = page.parent[i]
        if not out[i] and weight[best[i]] >= weight[best[up]]:
            best[up] = best[i]
    core = best[0]
    threshold, at = density[core], core
    while at:
        at = page.parent[at]
        threshold = min(threshold, density[at])

    chosen = [False] * size
    for i in range(size):
        if density[i] >= threshold and density[i] > 0:
            chosen[best[i]] = True
    # An article is taken whole, and so is what stands between chosen neighbours or as a heading before them.
    near = {}
    for i in range(1, size):
        near.setdefault(page.parent[i], []).append(i)
    for i in range(size):
        if chosen[i]:
            at = i
            while at and page.name[at] not in WHOLE:
                at = page.parent[at]
            chosen[at if at else i] = True
    for row in near.values():
        picked = [k for k, i in enumerate(row) if chosen[i]]
        if picked:
            first = picked[0]
            while first and page.name[row[first - 1]] in HEADINGS:
                first -= 1
            for k in range(first, picked[-1]):
                chosen[row[k]] = True
    for i in range(1, size):
        chosen[i] = (chosen[i] or chosen[page.parent[i]]) and not out[i]
    return chosen


def main_text(html: str) -> str:
    """The blocks of a page's article, each on a line of its own."""
    page = _Page(html)
    chosen = _article(page, _left_out(page))
    blocks, block = [], []
    for i, text in [*page.texts, (0, None)]:
        if text is None:
            line = " ".join("".join(block).split())
            if line:
                blocks.append(line)
            block = []
        elif chosen[i]:
            block.append(text)
    return "\n".join(blocks)


def _extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: (id_col, url_col, text).

    ``text`` is the page's article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, markup and reader comments. Character references are decoded, white space
    within a block is one space, and blocks are joined by line ends. A page that is null, empty or
    has no such text gives an empty text. Repeated rows are kept; other columns are not.
    """
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).cast("string").alias("html"))
    schema = f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, `{url_col}` {pages.schema[url_col].dataType.simpleString()}, text string"
    return rows.mapInArrow(_extracted, schema)
