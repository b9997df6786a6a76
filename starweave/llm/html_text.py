"""Visible text of web pages, laid out as a browser would.

A tree builder feeds open and close events, with the tags that authors leave
out, to a renderer that keeps one box for each list item, table cell and page.
Blocks start new lines, paragraphs are set apart, list items get their marks
and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object datalist".split())
HIDDEN_IN_DRAWINGS = frozenset("defs desc metadata symbol annotation annotation-xml".split())  # in svg and math
IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | frozenset(
    "html body address article aside dd details dialog div dt fieldset figcaption footer form header "
    "li main menu nav section summary tr td th thead tbody tfoot caption option legend".split())
CELLS = frozenset({"td", "th"})
# An opening tag ends these open elements, up to the nearest of the bounds.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **{tag: ({"thead", "tbody", "tfoot", "tr"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "thead", "tbody", "tfoot", "option", "caption"}
WALLS = frozenset({"table", "td", "th", "caption"})  # a paragraph is never ended from inside these
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WIDEST_COLUMN = 60  # wider columns are not padded


@dataclass
class Box:
    """Lines of one list item, cell or page."""

    lines: list[str] = field(default_factory=list)
    inline: list[str] = field(default_factory=list)
    apart: bool = False  # a blank line is due before the next line

    def end_line(self, preserve: bool = False) -> None:
        text = "".join(self.inline)
        self.inline.clear()
        if preserve:
            self.put(text.strip("\n").split("\n") if text.strip() else [])
        else:
            words = " ".join(text.split())
            self.put([words] if words else [])

    def put(self, lines: list[str]) -> None:
        if not lines:
            return
        if self.apart and self.lines:
            self.lines.append("")
        self.apart = False
        self.lines += lines


class PageText(HTMLParser):
    """Builds the element stack of a page and renders as elements open and close."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool]] = []  # tag, whether it is hidden by itself
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag in the stack
        self.hidden = 0
        self.preserved = 0
        self.boxes = [Box()]
        self.lists: list[int | None] = []  # next number of each open list
        self.tables: list[list[list[list[str]]]] = []

    def text(self, html: str) -> str:
        self.feed(html)
        self.close()
        while self.stack:
            self._leave()
        self.boxes[0].end_line()
        return "\n".join(self.boxes[0].lines)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in ENDS_PARAGRAPH:
            self._end_open({"p"}, WALLS)
        attributes = dict(attrs)
        in_drawing = bool(self.places["svg"] or self.places["math"])
        hidden = (tag in HIDDEN or tag in HIDDEN_IN_DRAWINGS and in_drawing or "hidden" in attributes
                  or bool(_INVISIBLE.search(attributes.get("style") or "")))
        if tag in VOID:
            if tag in ("br", "hr") and not self.hidden and not hidden:
                self.boxes[-1].end_line(self.preserved > 0)
            return
        if tag in CELLS and not self._inside("tr"):
            self.handle_starttag("tr", [])
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, hidden))
        self.hidden += hidden
        if not self.hidden:
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        walls = WALLS - {tag} if tag not in ("table", "html", "body") else set()
        self._end_open({tag}, walls)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.boxes[-1].inline.append(data)

    def _end_head(self) -> None:
        """Leave a head that was not closed before what cannot stand in it."""
        if self.stack and self.stack[-1][0] == "head":
            self._leave()

    def _last(self, tag: str) -> int:
        """Place of the innermost open element with this tag; -1 without one."""
        return self.places[tag][-1] if self.places[tag] else -1

    def _inside(self, tag: str) -> bool:
        return self._last(tag) > self._last("table")

    def _end_open(self, tags: set[str], bounds) -> None:
        """Leave the outermost open element of ``tags`` this side of ``bounds``,
        if any; of a single tag the innermost one."""
        bound = max((self._last(tag) for tag in bounds if tag not in tags), default=-1)
        found = [self._last(tag) if len(tags) == 1 else self.places[tag][bisect(self.places[tag], bound)]
                 for tag in tags if self._last(tag) > bound]
        while found and len(self.stack) > min(found):
            self._leave()

    def _enter(self, tag: str, attributes: dict) -> None:
        box = self.boxes[-1]
        if tag in BLOCKS:
            box.end_line(self.preserved > 0)
            box.apart |= tag in APART and not (tag in ("ul", "ol") and self.lists)
        if tag == "text":  # a label in a drawing
            box.inline.append(" ")
        elif tag == "pre":
            self.preserved += 1
        elif tag in ("ul", "ol", "menu"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        if tag == "li" or tag in CELLS:
            self.boxes.append(Box())

    def _leave(self) -> None:
        tag, hidden = self.stack.pop()
        self.places[tag].pop()
        was_hidden = self.hidden
        self.hidden -= hidden
        if was_hidden:
            return
        box = self.boxes[-1]
        if tag in BLOCKS:
            box.end_line(self.preserved > 0)
        if tag == "pre":
            self.preserved -= 1
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag == "li":
            self.boxes.pop()
            self.boxes[-1].put(self._item(box.lines))
        elif tag in CELLS:
            self.boxes.pop()
            if self.tables and self.tables[-1]:
                self.tables[-1][-1].append(box.lines)
            else:
                self.boxes[-1].put(box.lines)
        elif tag == "table":
            box.put(_aligned(self.tables.pop()))
        if tag in APART and not (tag in ("ul", "ol") and self.lists):
            self.boxes[-1].apart = True

    def _item(self, lines: list[str]) -> list[str]:
        mark = "- "
        if self.lists and self.lists[-1] is not None:
            mark = f"{self.lists[-1]}. "
            self.lists[-1] += 1
        return [(mark if i == 0 else " " * len(mark) * bool(line)) + line for i, line in enumerate(lines)]


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Lines of a table, its cells in columns two spaces apart."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *map(len, cell)])
    out = []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            parts = [(cell[n] if n < len(cell) else "").ljust(w if w <= WIDEST_COLUMN else 0)
                     for cell, w in zip(row, widths)]
            out.append("  ".join(parts).rstrip())
    return out


def _texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([PageText().text(html or "") for html in batch], dtype=object)


def visible_text(html: Column) -> Column:
    """All visible text of a page; empty for null, empty and invisible pages."""
    return F.pandas_udf(_texts, "string")(html)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return table(spark, folder, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))
