"""Single-pass HTML parser that extracts categories, links and product titles from a shop page."""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that never have an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tag -> (open element it implicitly closes, intervening containers that prevent this).
_IMPLIED_END_TAGS = {
    "li": ("li", ("ul", "ol", "menu")),
    "option": ("option", ("select",)),
    "optgroup": ("option", ("select",)),
}
_ASCII_WORD = re.compile(r"[^ \t\n\f\r]+")
# The characters with the Unicode property White_Space.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_OVERSIZED_CHAR_REF = re.compile(r"&#(?=[0-9]{600})0*([0-9]{1,8})[0-9]*")


def shorten_char_refs(html: str) -> str:
    """Shorten character references to fit Python's integer digit limit, keeping their meaning."""
    return _OVERSIZED_CHAR_REF.sub(r"&#\1", html)


@dataclass(frozen=True)
class Selectors:
    """HTML id and CSS classes that identify a shop's category dropdown, link items and titles."""

    category_box_id: str = "searchDropdownBox"
    link_item_class: str = "apb-browse-refinements-indent-2"
    grid_title_classes: str = "a-size-base-plus a-color-base a-text-normal"
    list_title_classes: str = "a-size-medium a-color-base a-text-normal"


DEFAULT_SELECTORS = Selectors()


@dataclass(slots=True)
class _Element:
    """An HTML element spanning text nodes from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    start: int
    end: int | None = None

    def classes(self) -> list[str]:
        return _ASCII_WORD.findall(self.attributes.get("class") or "")

    def holds(self, other: _Element) -> bool:
        return self.start < other.start and (self.end is None or other.start < self.end)

    def first_of(self, elements: list[_Element]) -> _Element | None:
        """Return the first descendant among ``elements``, which must be in document order."""
        index = bisect(elements, self.start, key=lambda element: element.start)
        return (
            elements[index]
            if index < len(elements) and self.holds(elements[index])
            else None
        )


class ShopPage(HTMLParser):
    """A parsed page, stored as text nodes (one after each tag) and the elements that span them."""

    def __init__(self, html: str, selectors: Selectors = DEFAULT_SELECTORS) -> None:
        super().__init__()
        self._selectors = selectors
        self._texts: list[list[str]] = [[]]
        self._elements: dict[str, list[_Element]] = defaultdict(list)
        self._category_box: _Element | None = None
        self._open: list[_Element] = []
        self._open_depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        self.feed(shorten_char_refs(html))
        # Leftover input starting with "<" is a truncated tag or comment, so don't flush it as text.
        if not self.rawdata.startswith("<"):
            self.close()

    def categories(self) -> list[str]:
        """Return the category dropdown options, preserving indentation from non-breaking spaces."""
        dropdown = self._category_box
        options = filter(dropdown.holds, self._elements["option"]) if dropdown else []
        texts = ("".join(self._text_nodes(option)) for option in options)
        return [
            " ".join(_ASCII_WORD.findall(text)).replace("\xa0", " ") for text in texts
        ]

    def links(self) -> list[dict[str, str]]:
        """Return the ``name`` and ``href`` of each link item that has both."""
        labels = [
            span
            for span in self._elements["span"]
            if span.attributes.get("dir") == "auto"
        ]
        links = []
        for item in self._elements["li"]:
            if self._selectors.link_item_class in item.classes():
                label = item.first_of(labels)
                anchor = item.first_of(self._elements["a"])
                if label and anchor and "href" in anchor.attributes:
                    name = "".join(self._text_nodes(label)).strip(_WHITE_SPACE)
                    links.append(
                        {"name": name, "href": anchor.attributes["href"] or ""}
                    )
        return links

    def titles(self) -> list[dict[str, str]]:
        """Return each ``title`` and its ``layout``, using list titles if no grid titles exist."""
        grid_titles = self._titles("grid", self._selectors.grid_title_classes.split())
        return grid_titles or self._titles(
            "list", self._selectors.list_title_classes.split()
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._texts.append([])
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = _Element(tag, dict(reversed(attrs)), len(self._texts) - 1)
        self._elements[tag].append(element)
        if element.attributes.get("id") == self._selectors.category_box_id:
            self._category_box = self._category_box or element
        self._open_depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _VOID_TAGS:
            self._end(tag)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        self._texts.append([])
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self.cdata_elem:
            self._texts[-1].append(data)

    def handle_comment(self, data: str) -> None:
        self._texts.append([])

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment regardless of its keyword, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tag: str, containers: tuple[str, ...] = ()) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        depth = self._open_depths[tag][-1]
        if depth > max(
            (self._open_depths[name][-1] for name in containers), default=-1
        ):
            for element in self._open[depth:]:
                element.end = len(self._texts) - 1
                self._open_depths[element.tag].pop()
            del self._open[depth:]

    def _titles(self, layout: str, classes: list[str]) -> list[dict[str, str]]:
        titles = (
            "".join(text.strip(_WHITE_SPACE) for text in self._text_nodes(span))
            for span in self._elements["span"]
            if span.classes() == classes
        )
        return [{"layout": layout, "title": title} for title in titles]

    def _text_nodes(self, element: _Element) -> list[str]:
        return ["".join(chunks) for chunks in self._texts[element.start : element.end]]
