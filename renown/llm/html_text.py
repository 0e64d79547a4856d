"""Extract the visible text of web pages, formatted like a text-mode browser.

Paragraphs are separated by a blank line and other blocks by a line break. List items get bullets or
numbers and hanging indents, table cells are padded into columns, and preformatted text keeps its
whitespace. Visibility is determined by tags, attributes, inline styles and embedded stylesheets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from renown.llm.html_styles import Styles
from renown.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    LIST_TAGS,
    METADATA_TAGS,
    Element,
    parse_html,
    tag_set,
)
from renown.llm.tasks import make_scalar_udf, sanitize_utf8
from renown.llm.text_layout import TextFlow, TableLayout

# Elements that are not rendered, have vertical margins, or preserve whitespace, respectively.
NON_RENDERED_TAGS = METADATA_TAGS | tag_set(
    "audio canvas datalist defs desc head iframe noembed rp video"
)
SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table xmp")
)
PREFORMATTED_TAGS = tag_set("pre textarea xmp")
_LINE_BREAKING_TAGS = BLOCK_TAGS | tag_set("caption option")
_BLOCK_DISPLAYS = (
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
)
# Each nesting level copies its text, so cells beyond this depth are rendered sequentially.
MAX_NESTED_TABLES = 8

_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


class _RenderContext(NamedTuple):
    """Inherited rendering state: the output flow, styling, and enclosing list and table."""

    flow: TextFlow
    styles: Styles
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None
    grid: TableLayout | None = None
    tables: int = 0


class _ListMarkers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, element: Element):
        self._numbered = element.tag == "ol"
        self._next = _parse_int_attribute(element, "start", 1)

    def take(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + 1
        return f"{number}. " if self._numbered else "* "


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the visible ``text`` extracted from each row's ``html``.

    Null or empty HTML yields an empty string, and malformed markup is repaired. Long pages are not
    truncated. All rows are preserved, including duplicates and rows with a null id. Other columns
    are ignored, and empty input returns no rows. No shuffle is required.
    """
    text_col = make_scalar_udf(extract_visible_text, "string")(sanitize_utf8("html"))
    return pages_df.select("page_id", "url", text_col.alias("text"))


def extract_visible_text(html: str | None) -> str:
    """Return the visible text of a single HTML page."""
    root, stylesheets = parse_html(html or "")
    flow = TextFlow()
    # Traverse with a stack of generators so that deep nesting cannot hit the recursion limit.
    stack = [_render(root, _RenderContext(flow, Styles(stylesheets)))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render(*child))
        else:
            stack.pop()
    return flow.text()


def _render(
    element: Element, parent_ctx: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    """Render an element, yielding each child element and its context for the caller to render."""
    style = parent_ctx.styles.of(element)
    if not _is_displayed(element, style):
        return
    tag = element.tag
    flow = parent_ctx.flow
    child_ctx = _apply_style(element, style, parent_ctx)
    is_nested_list = tag in LIST_TAGS and parent_ctx.markers is not None
    is_block = tag in _LINE_BREAKING_TAGS or style.get("display") in _BLOCK_DISPLAYS
    line_breaks = 2 if tag in SPACED_TAGS and not is_nested_list else int(is_block)
    flow.separate(line_breaks)
    prefix = None
    if tag == "br":
        flow.break_line()
    elif tag == "li":
        prefix = parent_ctx.markers.take(element) if parent_ctx.markers else "* "
    elif tag in ("blockquote", "dd"):
        prefix = "    "
    elif tag in LIST_TAGS:
        child_ctx = child_ctx._replace(markers=_ListMarkers(element))
    elif tag == "table":
        child_ctx = child_ctx._replace(grid=TableLayout(), tables=parent_ctx.tables + 1)
    elif tag == "tr":
        parent_ctx.grid.start_row()
    elif tag in CELLS and parent_ctx.tables > MAX_NESTED_TABLES:
        flow.separate(1)
    elif tag in CELLS:
        spans = (
            _parse_int_attribute(element, name, 1) for name in ("colspan", "rowspan")
        )
        child_ctx = child_ctx._replace(
            flow=parent_ctx.grid.add_cell(*spans), markers=None
        )

    if prefix:
        flow.indent(prefix)
    for child in _visible_children(element):
        if not isinstance(child, str):
            yield child, child_ctx
        elif child_ctx.visible:
            (
                child_ctx.flow.write_verbatim
                if child_ctx.preformatted
                else child_ctx.flow.write
            )(child)
    if prefix:
        flow.dedent()
    if tag == "table":
        flow.separate(1)
        flow.write_verbatim(child_ctx.grid.text())
    flow.separate(line_breaks)


def _is_displayed(element: Element, style: dict[str, str]) -> bool:
    tag, attributes = element.tag, element.attributes
    if (
        tag in NON_RENDERED_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return False
    return style.get("display") != "none"


def _apply_style(
    element: Element, style: dict[str, str], ctx: _RenderContext
) -> _RenderContext:
    """Return the context with the element's visibility and whitespace rules applied."""
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        ctx = ctx._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        return ctx._replace(preformatted=style["white-space"].startswith("pre"))
    return ctx._replace(preformatted=True) if element.tag in PREFORMATTED_TAGS else ctx


def _visible_children(element: Element) -> list[Element | str]:
    """Return all children, or only the first ``summary`` of a closed ``details`` element."""
    if element.tag != "details" or "open" in element.attributes:
        return element.children
    return [
        child for child in element.children if getattr(child, "tag", None) == "summary"
    ][:1]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
