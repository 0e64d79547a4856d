"""Plain-text layout: flowing text with spacing and indentation, and column-aligned tables."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import zip_longest
from typing import NamedTuple
from unicodedata import combining, east_asian_width

COLUMN_GAP = 2
# Cap indentation and padding so that a malicious page cannot inflate the output with whitespace.
MAX_INDENTS = 16
MAX_CELL_WIDTH = 80
MAX_SPAN = 100
MAX_LINE_WIDTH = 400

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


class TextFlow:
    """A text buffer that defers spaces and line breaks until the next word, to collapse them."""

    def __init__(self):
        self._parts: list[str] = []
        self._leads: list[str] = []
        self._breaks, self._space = 0, False

    def separate(self, min_breaks: int) -> None:
        """Ensure at least ``min_breaks`` line breaks before the next text."""
        self._breaks = max(self._breaks, min_breaks)

    def break_line(self) -> None:
        """Add one line break."""
        self._breaks += 1

    def indent(self, prefix: str) -> None:
        """Start the next line with ``prefix``, and indent subsequent lines by its length."""
        self._leads.append(prefix)

    def dedent(self) -> None:
        """Remove the innermost indentation level."""
        self._leads.pop()

    def write(self, text: str) -> None:
        """Append text, collapsing each run of whitespace to a single space."""
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        """Append text, preserving its spaces and line breaks."""
        body = text.lstrip("\n")
        self.separate(len(text) - len(body))
        for index, line in enumerate(body.split("\n")):
            self._breaks += index > 0
            if line:
                self._put(line)

    def text(self) -> str:
        """Return the text written so far, excluding pending spaces and line breaks."""
        return "".join(self._parts)

    def _put(self, fragment: str) -> None:
        if self._breaks or not self._parts:
            prefixes = self._leads[-MAX_INDENTS:]
            self._parts += ["\n" * self._breaks if self._parts else "", *prefixes]
            self._leads[-MAX_INDENTS:] = [" " * len(prefix) for prefix in prefixes]
        elif self._space:
            self._parts.append(" ")
        self._parts.append(fragment)
        self._breaks, self._space = 0, False


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    content: TextFlow


class TableLayout:
    """A plain-text table with left-aligned columns."""

    def __init__(self):
        self._rows: list[list[_Cell]] = [[]]
        self._taken_until_row: dict[int, int] = {}

    def start_row(self) -> None:
        """Start a new row for subsequent cells."""
        self._rows.append([])

    def add_cell(self, column_span: int, row_span: int) -> TextFlow:
        """Add a cell at the current row's next free column, and return its ``TextFlow``."""
        row = self._rows[-1]
        start = row[-1].end_column if row else 0
        while self._taken_until_row.get(start, 0) > len(self._rows):
            start += 1
        end = start + min(max(column_span, 1), MAX_SPAN)
        if row_span > 1 and start < MAX_LINE_WIDTH:
            self._taken_until_row |= dict.fromkeys(
                range(start, end), len(self._rows) + row_span
            )
        row.append(_Cell(start, end, TextFlow()))
        return row[-1].content

    def text(self) -> str:
        """Render the table, omitting empty rows. Each row has the height of its tallest cell."""
        cell_lines = {
            cell: cell.content.text().split("\n") for row in self._rows for cell in row
        }
        offsets = _column_offsets(cell_lines)
        output_lines = []
        for row in self._rows:
            nonempty_cells = [cell for cell in row if cell_lines[cell] != [""]]
            for fragments in zip_longest(
                *(cell_lines[cell] for cell in nonempty_cells)
            ):
                parts, line_width = [], 0
                for cell, fragment in zip(nonempty_cells, fragments):
                    if fragment:
                        gap = max(
                            offsets[cell.first_column] - line_width,
                            COLUMN_GAP * bool(parts),
                        )
                        parts.append(" " * gap + fragment)
                        line_width += gap + _display_width(fragment)
                output_lines.append("".join(parts))
        return "\n".join(output_lines)


def _display_width(line: str) -> int:
    """Return the display width: wide East Asian characters count as 2, combining marks as 0."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (east_asian_width(char) in ("W", "F"))
        for char in line
        if not combining(char)
    )


def _column_offsets(cell_lines: dict[_Cell, list[str]]) -> dict[int, int]:
    """Compute each column's start offset, just past all cells that end before that column."""
    cells_by_end = defaultdict(list)
    for cell in cell_lines:
        cells_by_end[cell.end_column].append(cell)
    offsets, right_edge = {}, 0
    for column in sorted(
        {cell.first_column for cell in cell_lines} | set(cells_by_end)
    ):
        for cell in cells_by_end[column]:
            if width := min(max(map(_display_width, cell_lines[cell])), MAX_CELL_WIDTH):
                right_edge = max(
                    right_edge, offsets[cell.first_column] + width + COLUMN_GAP
                )
        offsets[column] = min(right_edge, MAX_LINE_WIDTH)
    return offsets
