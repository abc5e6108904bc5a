"""Extract the visible text of web pages, formatted as a text browser would render it."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from shelfline.llm.batches import with_batch_columns
from shelfline.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    Element,
    parse_page,
)

COLUMN_GAP = 2

# Cap padding so that one huge cell does not inflate every row. Wider text overflows and is not truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1000
MAX_COLUMN_SPAN = 100

_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea", "tr"}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``title`` and ``text`` columns with the title and visible text of each row's ``html``.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a new line. List
    items get a bullet or number, nested lists and blockquotes are indented, table cells are aligned in columns, and
    preformatted text keeps its whitespace. Scripts, styles, comments, closed dialogs and details, and content hidden
    by a ``hidden`` or ``style`` attribute are omitted. Stylesheets are not applied.

    Any string is accepted, however malformed or deeply nested. Null or empty HTML produces empty text and a null
    title. Rows are rendered independently, without a shuffle, so duplicates are kept and empty input produces no rows.
    """

    def render_batch(batch: pa.Array) -> tuple:
        return tuple(zip(*map(render_page, batch.to_pylist()), strict=True))

    return with_batch_columns(
        pages, [coalesce("html", lit(""))], render_batch, "title string, text string"
    )


def render_page(page: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    page = (
        page.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    body, title = parse_page(_OVERLONG_REFERENCE.sub(r"&#\1", page))
    return title, "\n".join(_LayoutBox().lines_of(body)).replace("\xa0", " ")


class _LayoutBox:
    """Accumulates the rendered lines of a page, list item, blockquote or table cell."""

    def __init__(
        self, preserve_whitespace: bool = False, in_list: bool = False
    ) -> None:
        self._keeps_spaces = preserve_whitespace
        self._in_list = in_list
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._spaced = False
        self._number: int | None = None

    def lines_of(self, element: Element) -> list[str]:
        """Render the children of ``element`` as lines, stripping leading and trailing blank lines."""
        self._children(element)
        self._end_block(spaced=False)
        text = "\n".join(self._lines).strip("\n")
        return text.split("\n") if text else []

    def _children(self, element: Element) -> None:
        saved_state = self._keeps_spaces, self._number
        if element.tag in ("pre", "textarea", "xmp") or element.style.get(
            "white-space", ""
        ).startswith("pre"):
            self._keeps_spaces = True
        if element.tag in LISTS:
            self._number = (
                _parse_int_attribute(element, "start", 1)
                if element.tag == "ol"
                else None
            )
        for i, child in enumerate(element.children):
            if isinstance(child, str):
                self._text(
                    child.removeprefix("\n")
                    if i == 0 and element.tag in ("pre", "textarea")
                    else child
                )
            else:
                self._element(child)
        self._keeps_spaces = saved_state[0]
        if element.tag in LISTS:
            self._number = saved_state[1]

    def _element(self, element: Element) -> None:
        tag = element.tag
        display = element.style.get("display", "")
        if tag == "br":
            self._end_line()
        elif display.startswith("inline") and tag != "table":
            self._children(element)
        elif tag in _LINE_BREAKING_TAGS or display in ("block", "flex", "grid"):
            spaced = tag in PARAGRAPHS and not (tag in LISTS and self._in_list)
            self._end_block(spaced)
            self._block(element)
            self._end_block(spaced)
        else:
            self._children(element)

    def _block(self, element: Element) -> None:
        if element.tag == "table":
            for line in _render_table(list(self._rows(element))):
                self._add_line(line)
        elif element.tag == "li":
            number = (
                None
                if self._number is None
                else _parse_int_attribute(element, "value", self._number)
            )
            self._number = None if number is None else number + 1
            self._indented(element, "* " if number is None else f"{number}. ")
        elif element.tag in ("blockquote", "dd"):
            self._indented(element, "  ")
        else:
            self._children(element)

    def _rows(self, element: Element) -> Iterator[list[Element]]:
        """Yield the cells of each row. Captions and other content outside cells are rendered above the table."""
        cells = []
        for child in element.children:
            if isinstance(child, str):
                self._text(child)
            elif child.tag in CELLS:
                cells.append(child)
            elif child.tag == "tr" or child.tag in ROW_GROUPS:
                yield from self._rows(child)
            else:
                self._element(child)
        self._end_block(spaced=False)
        if cells:
            yield cells

    def _indented(self, element: Element, marker: str) -> None:
        for i, line in enumerate(
            _LayoutBox(self._keeps_spaces, in_list=element.tag == "li").lines_of(
                element
            )
        ):
            self._add_line((" " * len(marker) if i else marker) + line)

    def _text(self, text: str) -> None:
        if self._keeps_spaces:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self._end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def _end_block(self, spaced: bool) -> None:
        if self._parts:
            self._end_line()
        self._spaced |= spaced

    def _end_line(self) -> None:
        self._add_line("".join(self._parts))
        self._parts.clear()

    def _add_line(self, line: str) -> None:
        if self._spaced and self._lines and self._lines[-1]:
            self._lines.append("")
        self._lines.append(line.rstrip(" \xa0"))
        self._spaced = False


class _Cell(NamedTuple):
    first: int
    last: int
    alignment: str
    lines: list[str]


def _render_table(rows: list[list[Element]]) -> Iterator[str]:
    """Yield the lines of a table, padding each cell's text to align with its columns."""
    grid = list(_build_grid(rows))
    widths = defaultdict(int)
    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell.last - cell.first
    ):
        min_width = (
            min(max(map(_display_width, cell.lines), default=0), MAX_COLUMN_WIDTH)
            + COLUMN_GAP
        )
        widths[cell.last] += max(
            0,
            min_width
            - sum(widths[column] for column in range(cell.first, cell.last + 1)),
        )
    offsets = list(
        accumulate(
            (widths[column] for column in range(max(widths, default=-1) + 1)), initial=0
        )
    )
    for row in grid:
        line_parts = defaultdict(list)
        line_widths = defaultdict(int)
        for cell in row:
            for i, text in enumerate(cell.lines):
                free_width = max(
                    0,
                    offsets[cell.last + 1]
                    - offsets[cell.first]
                    - COLUMN_GAP
                    - _display_width(text),
                )
                start = offsets[cell.first] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.alignment, 0)
                padding = max(
                    min(start, MAX_TABLE_WIDTH) - line_widths[i],
                    COLUMN_GAP if line_widths[i] else 0,
                )
                line_parts[i].append(" " * padding + text)
                line_widths[i] += padding + _display_width(text)
        yield from map("".join, line_parts.values())


def _build_grid(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by a rowspan from an earlier row."""
    rowspan_ends: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while rowspan_ends.get(column, 0) > row_idx and column < MAX_TABLE_WIDTH:
                column += 1
            span = min(
                max(_parse_int_attribute(element, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            rowspan_ends |= dict.fromkeys(
                range(column, column + span),
                row_idx + _parse_int_attribute(element, "rowspan", 1),
            )
            alignment = (
                element.style.get("text-align")
                or element.attributes.get("align", "").lower()
            )
            cells.append(
                _Cell(
                    column, column + span - 1, alignment, _LayoutBox().lines_of(element)
                )
            )
            column += span
        yield cells


def _display_width(text: str) -> int:
    """Return the width in terminal columns. East Asian wide characters count as two, combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
