"""Visible text of web pages by layout-aware rendering.

A tree builder turns tags into elements, closing those that HTML lets authors
leave open; visibility rules hide what a browser would not show; and a renderer
writes the rest the way it is laid out: blocks on lines of their own, paragraphs
apart, list items with their marks, and table cells aligned in columns.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import map_batches
from helixlake.sources.tables import read_table

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a browser does not render.
HIDDEN = set("head title script style template noscript iframe object audio video canvas datalist".split())
#: Elements of SVG and MathML that are not drawn where they stand.
HIDDEN_FOREIGN = set(
    "annotation annotation-xml defs desc metadata title symbol clippath mask marker pattern lineargradient radialgradient mphantom".split()
)
#: Elements of SVG and MathML whose content is HTML again.
HTML_INSIDE = set("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
#: Elements of SVG and MathML that start and end a line: labels and rows of a matrix.
FOREIGN_BLOCKS = {"text", "foreignobject", "mtr"}
#: HTML elements that end an SVG drawing or a formula left open.
ENDS_FOREIGN = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol "
    "p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Elements that may stand in a head; any other ends it.
IN_HEAD = set("title meta link base style script noscript noframes template".split())
#: Elements that start and end a line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section summary table ul".split()
)
#: Blocks with an empty line around them.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
#: What a start tag closes, and the elements beyond which it does not look.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
CLOSES_P = BLOCKS - {"html", "body", "caption", "legend", "option"}
SCOPES = {"table", "td", "th", "caption", "button", "html"}
#: End tags that also close cells and tables left open inside their element.
ENDS_CELLS = set("tr table tbody thead tfoot body html".split())
#: Tables inside this many others are laid out as plain blocks; browsers stop nesting elements at the same depth.
NESTED_TABLES = 512
#: The widest and tallest cell that HTML allows.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
INTEGER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,9})")
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    """A node of the page; ``content`` mixes texts and elements in order, ``foreign`` marks SVG and MathML."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    content: list = field(default_factory=list)
    foreign: bool = False


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however carelessly it is written."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.tables: list[Element] = []

    def _nearest(self, tags: Iterable[str]) -> int:
        """Where the innermost open element named in ``tags`` stands; 0 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _cut(self, at: int) -> None:
        """Close the elements from place ``at`` on."""
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()

    def _close(self, tags: set[str], scope: set[str]) -> None:
        """Close the nearest open element named in ``tags``, and again, up to an element of ``scope``."""
        limit = self._nearest(scope)
        while (at := self._nearest(tags)) > limit:
            self._cut(at)

    def _in_foreign(self) -> bool:
        return self.open[-1].foreign and self.open[-1].tag not in HTML_INSIDE

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in ENDS_FOREIGN and self._in_foreign():
            self._cut(len(self.open) - 1)
        if self._in_foreign():
            self._add(Element(tag, dict(attrs), foreign=True))
            return
        if tag in CLOSES_P:
            self._close({"p"}, SCOPES)
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        elif self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._cut(len(self.open) - 1)
        self._add(Element(tag, dict(attrs), foreign=tag in ("svg", "math")))

    def _add(self, element: Element) -> None:
        self.open[-1].content.append(element)
        if element.foreign or element.tag not in VOID:
            self.places[element.tag].append(len(self.open))
            self.open.append(element)
            if element.tag == "table" and len(self.places["table"]) <= NESTED_TABLES:
                self.tables.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only SVG and MathML elements are closed by a slash in their start tag."""
        self.handle_starttag(tag, attrs)
        if self.open[-1].foreign and self.open[-1].tag == tag:
            self._cut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
            return
        at = self._nearest([tag])
        if at and (tag in ENDS_CELLS or at >= self._nearest(("td", "th", "table"))):
            self._cut(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACES.sub("", data):
            self._cut(len(self.open) - 1)
        self.open[-1].content.append(data)


def _shown(element: Element) -> bool:
    at = element.attributes
    if element.tag in HIDDEN or "hidden" in at or UNSEEN.search(at.get("style") or ""):
        return False
    if element.foreign and (element.tag in HIDDEN_FOREIGN or at.get("display") == "none" or at.get("visibility") == "hidden"):
        return False
    return not (element.tag == "dialog" and "open" not in at)


class _Page:
    """Lines of output; spaces and empty lines are held back until text follows."""

    def __init__(self) -> None:
        self.lines: list[list[str]] = [[]]
        self.space = False
        self.gap = 0

    def text(self, data: str, exact: bool) -> None:
        if exact:
            for number, line in enumerate(data.split("\n")):
                if number:
                    self.lines.append([])
                if line:
                    self._put(line)
            return
        words = SPACES.sub(" ", data)
        if words.startswith(" "):
            self.space, words = True, words[1:]
        if words:
            ends = words.endswith(" ")
            self._put(words[:-1] if ends else words)
            self.space = ends

    def _put(self, data: str) -> None:
        if self.gap:
            if any(self.lines[-1]) or len(self.lines) > 1:
                self.lines.extend([] for _ in range(self.gap))
            self.gap = 0
        elif self.space and self.lines[-1]:
            self.lines[-1].append(" ")
        self.space = False
        self.lines[-1].append(data)

    def block(self, apart: bool) -> None:
        if self.lines[-1] or self.gap:
            self.gap = max(self.gap, 2 if apart else 1)
        self.space = False

    def line_break(self) -> None:
        if self.gap:
            self.gap += 1
        else:
            self.lines.append([])
        self.space = False

    def __str__(self) -> str:
        return "\n".join("".join(line).rstrip() for line in self.lines).strip("\n")


def _width(text: str) -> int:
    """Columns a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _table_rows(table: Element) -> tuple[list[list[Element]], list]:
    """A table's visible rows of cells, its own only, and everything in it that is no row."""
    rows: list[list[Element]] = []
    others: list = []
    todo = list(reversed(table.content))
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            others.append(item)
        elif not _shown(item):
            continue
        elif item.tag in ("thead", "tbody", "tfoot"):
            todo.extend(reversed(item.content))
        elif item.tag == "tr":
            rows.append([c for c in item.content if isinstance(c, Element) and c.tag in ("td", "th") and _shown(c)])
            others.extend(c for c in item.content if isinstance(c, str) or c.tag not in ("td", "th"))
        elif item.tag in ("td", "th"):
            rows.append([item])
        else:
            others.append(item)
    return rows, others


def _integer(element: Element, name: str, default: int) -> int:
    """The number an attribute starts with."""
    found = INTEGER.match(element.attributes.get(name) or "")
    return int(found[1]) if found else default


def _placed(rows: list[list[Element]]) -> list[list[tuple[int, int, Element]]]:
    """Every row's cells with the columns they start at and end before; a cell of several rows keeps its columns in those below."""
    held: dict[int, int] = {}
    placed = []
    for row in rows:
        below = {column: left - 1 for column, left in held.items() if left > 1}
        column = 0
        cells = []
        for cell in row:
            while column in held:
                column += 1
            end = column + min(max(_integer(cell, "colspan", 1), 1), MOST_COLUMNS)
            tall = _integer(cell, "rowspan", 1)
            tall = MOST_ROWS if tall == 0 else min(max(tall, 1), MOST_ROWS)
            if tall > 1:
                below.update(dict.fromkeys(range(column, end), tall - 1))
            cells.append((column, end, cell))
            column = end
        placed.append(cells)
        held = below
    return placed


def _table(table: Element, tables: dict[int, str]) -> str:
    """A table's cells as aligned columns; a cell of several lines takes several."""
    placed = _placed(_table_rows(table)[0])
    starts = sorted({start for row in placed for start, _, _ in row})
    rows = [[(bisect_left(starts, a), bisect_left(starts, b), _render(c, tables).split("\n")) for a, b, c in row] for row in placed]
    widths = [0] * len(starts)
    for start, end, lines in sorted((cell for row in rows for cell in row), key=lambda cell: cell[1] - cell[0]):
        room = sum(widths[start:end]) + 2 * (end - start - 1)
        widths[end - 1] += max(max(map(_width, lines)) - room, 0)
    offsets = [0, *itertools.accumulate(w + 2 for w in widths)]
    out = []
    for row in rows:
        for n in range(max((len(lines) for _, _, lines in row), default=0)):
            line, used = [], 0
            for start, _, lines in row:
                if n < len(lines) and lines[n]:
                    line.append(" " * (offsets[start] - used) + lines[n])
                    used = offsets[start] + _width(lines[n])
            out.append("".join(line).rstrip())
    return "\n".join(out)


def _labels(parent: Element) -> dict[int, str]:
    """The marks of a list's visible items, by the item's identity."""
    items = [c for c in parent.content if isinstance(c, Element) and c.tag == "li" and _shown(c)]
    if parent.tag != "ol":
        return {id(item): "- " for item in items}
    step = -1 if "reversed" in parent.attributes else 1
    number = _integer(parent, "start", len(items) if step < 0 else 1)
    labels = {}
    for item in items:
        number = _integer(item, "value", number)
        labels[id(item)] = f"{number}. "
        number += step
    return labels


def _render(top: Element, tables: dict[int, str]) -> str:
    """The text of an element's content, with the texts of the tables in it given by their identity."""
    page = _Page()
    todo: list[tuple] = [("in", c, "", False) for c in reversed(top.content)]
    while todo:
        step, item, mark, exact = todo.pop()
        if step == "out":
            page.block(item in SPACED)
        elif isinstance(item, str):
            page.text(item, exact)
        elif _shown(item):
            tag = item.tag
            if tag == "br":
                page.line_break()
                continue
            if tag == "img":
                page.text(item.attributes.get("alt") or "", False)
                continue
            if tag in BLOCKS or item.foreign and tag in FOREIGN_BLOCKS:
                page.block(tag in SPACED)
                todo.append(("out", tag, "", False))
            if id(item) in tables:
                others = [c for c in _table_rows(item)[1] if not isinstance(c, str) or c.strip()]
                todo.append(("in", tables[id(item)], "", True))
                todo.extend(("in", c, "", False) for c in reversed(others))
                continue
            if mark:
                page.text(mark, True)
            elif tag in ("td", "th", "mtd"):
                page.space = True
            labels = _labels(item) if tag in ("ol", "ul", "menu") else {}
            exact = exact or tag in ("pre", "textarea")
            todo.extend(("in", child, labels.get(id(child), ""), exact) for child in reversed(item.content))
    return str(page)


def visible_text(html: str | None) -> str:
    """All text that a browser would show of a page, laid out as plain text; empty for null."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    tables: dict[int, str] = {}
    for table in reversed(builder.tables):
        tables[id(table)] = _table(table, tables)
    return _render(builder.root, tables)


def extract(pages: DataFrame) -> DataFrame:
    """The visible text of every page: page_id, url, text and its length in characters.

    A null or empty page, or one that shows nothing, gives an empty text.
    Repeated rows are rendered alike; other columns are ignored.
    """

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            texts = [visible_text(h) for h in batch.column("html").to_pylist()]
            return {
                "page_id": batch.column("page_id"),
                "url": batch.column("url"),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            }

        return run

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_batches(columns, make, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every crawled page."""
    return extract(read_table(spark, folder, "pages"))
