"""Table extraction from one HTML page, the only per-row Python in the library.

The rules, applied with the standard library's ``html.parser``:

* Tag and attribute names are case-insensitive; comments, ``script`` and
  ``style`` content are text, never tags, so ``<table>`` inside them is ignored.
* Every ``table`` element, nested ones included, is a table; tables are
  numbered in order of their start tags.
* A table's rows are every ``tr`` inside it (nested tables' rows included),
  its header texts every ``th`` inside it, and a row's cells every ``td``
  inside the row.
* A cell's text joins all descendant text (entities decoded, so ``&nbsp;`` is
  a no-break space; comment text excluded) and strips leading and trailing
  whitespace.
* Unclosed ``td``, ``th`` and ``tr`` end at the next cell, row, or the end of
  an enclosing element.  End tags never cross a table boundary.
* A table's heading is the text of the nearest ``h2`` or ``h3`` that started
  before it anywhere in the page, stripped and lower-cased, or ''.
* A row's markup is its source text, lower-cased; ``sym`` is its ``data-sym``
  attribute.

This module has no dependency beyond the standard library so that it can be
shipped to Python workers by value.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
CELL_TAGS = ("td", "th")
HEADING_TAGS = ("h2", "h3")


class _Element:
    __slots__ = ("tag", "t0", "t1", "src0", "src1", "tds", "ths", "trs", "heading", "sym")

    def __init__(self, tag, t0, src0):
        self.tag = tag
        self.t0 = t0
        self.t1 = None
        self.src0 = src0
        self.src1 = None


class _TableParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.html = html
        self.line_starts = [0]
        find = html.find
        i = find("\n")
        while i >= 0:
            self.line_starts.append(i + 1)
            i = find("\n", i + 1)
        self.text: list[str] = []
        self.stack: list[_Element] = []
        self.tables: list[_Element] = []
        self.last_heading: _Element | None = None

    # -- positions -------------------------------------------------------
    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _close(self, el: _Element, src_end: int) -> None:
        el.t1 = len(self.text)
        el.src1 = src_end

    def _pop_to(self, index: int, src_end_inner: int, src_end_self: int) -> None:
        """Close stack[index:] (innermost first)."""
        stack = self.stack
        while len(stack) > index + 1:
            self._close(stack.pop(), src_end_inner)
        self._close(stack.pop(), src_end_self)

    def _find_open(self, tags, stop_at_table: bool = True) -> int:
        """Index of the innermost open element with one of ``tags``, within the current table."""
        stack = self.stack
        for i in range(len(stack) - 1, -1, -1):
            t = stack[i].tag
            if t in tags:
                return i
            if stop_at_table and t == "table":
                return -1
        return -1

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, self._offset(), void=tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, self._offset(), void=True)

    def _start(self, tag, attrs, pos, void):
        if tag in CELL_TAGS:
            i = self._find_open(("td", "th", "tr"))
            if i >= 0 and self.stack[i].tag != "tr":
                self._pop_to(i, pos, pos)
        elif tag == "tr":
            i = self._find_open(("tr",))
            if i >= 0:
                self._pop_to(i, pos, pos)
        if void:
            return
        el = _Element(tag, len(self.text), pos)
        stack = self.stack
        if tag == "td":
            for anc in stack:
                if anc.tag == "tr":
                    anc.tds.append(el)
        elif tag == "th":
            for anc in stack:
                if anc.tag == "table":
                    anc.ths.append(el)
        elif tag == "tr":
            el.tds = []
            el.sym = None
            for k, v in attrs:
                if k == "data-sym":
                    el.sym = v
                    break
            for anc in stack:
                if anc.tag == "table":
                    anc.trs.append(el)
        elif tag == "table":
            el.ths = []
            el.trs = []
            el.heading = self.last_heading
            self.tables.append(el)
        elif tag in HEADING_TAGS:
            self.last_heading = el
        stack.append(el)

    def handle_endtag(self, tag):
        if tag == "table":
            i = self._find_open(("table",), stop_at_table=False)
        else:
            i = self._find_open((tag,))
        if i < 0:
            return
        pos = self._offset()
        gt = self.html.find(">", pos)
        end = len(self.html) if gt < 0 else gt + 1
        self._pop_to(i, pos, end)

    def handle_data(self, data):
        self.text.append(data)

    def finish(self) -> None:
        self.close()
        end = len(self.html)
        while self.stack:
            self._close(self.stack.pop(), end)

    def text_of(self, el: _Element) -> str:
        return "".join(self.text[el.t0 : el.t1]).strip()


def extract_tables(html: str | None) -> list[dict]:
    """All tables of one page as dicts ready for Arrow conversion."""
    if not html:
        return []
    p = _TableParser(html)
    p.feed(html)
    p.finish()
    out = []
    src = html
    for idx, t in enumerate(p.tables):
        heading = p.text_of(t.heading).lower() if t.heading is not None else ""
        rows = [
            {
                "cells": [p.text_of(td) for td in tr.tds],
                "markup": src[tr.src0 : tr.src1].lower(),
                "sym": tr.sym,
            }
            for tr in t.trs
        ]
        out.append(
            {
                "table_idx": idx,
                "heading": heading,
                "header_texts": [p.text_of(th) for th in t.ths],
                "rows": rows,
            }
        )
    return out


def arrow_tables_type():
    """Arrow type of the ``tables`` column: list<struct<table_idx, heading, header_texts, rows>>."""
    import pyarrow as pa

    row = pa.struct(
        [
            pa.field("cells", pa.list_(pa.string())),
            pa.field("markup", pa.string()),
            pa.field("sym", pa.string()),
        ]
    )
    table = pa.struct(
        [
            pa.field("table_idx", pa.int32()),
            pa.field("heading", pa.string()),
            pa.field("header_texts", pa.list_(pa.string())),
            pa.field("rows", pa.list_(row)),
        ]
    )
    return pa.list_(table)


def parse_batches(batches, html_index: int, keep: list[int], names: list[str], chunk: int):
    """Arrow batches of pages in, batches of the kept columns plus ``tables`` out.

    Batches are cut into chunks of ``chunk`` pages so a worker never holds
    more than that many parsed pages at once.
    """
    import pyarrow as pa

    tables_type = arrow_tables_type()
    for batch in batches:
        for start in range(0, batch.num_rows, chunk):
            part = batch.slice(start, chunk)
            html = part.column(html_index).to_pylist()
            parsed = pa.array([extract_tables(h) for h in html], type=tables_type)
            cols = [part.column(i) for i in keep]
            yield pa.RecordBatch.from_arrays(cols + [parsed], names=names + ["tables"])
