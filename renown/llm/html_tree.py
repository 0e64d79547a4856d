"""Parse an HTML page into an element tree, inferring omitted tags.

The standard library tokenises the page. Tree construction follows the HTML standard's rules for
optional tags. Each tag takes constant time, so parsing stays linear even for unclosed or deeply
nested markup.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser
from itertools import chain

from renown.functions.markup import shorten_char_refs


def tag_set(names: str) -> frozenset[str]:
    """Build a set from whitespace-separated tag names."""
    return frozenset(names.split())


# Element categories defined by the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
METADATA_TAGS = tag_set("base link meta noframes noscript script style template title")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li main nav p pre search section summary table xmp"
    )
)

_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
_SCOPE = CELLS | tag_set("button caption object table template")
_TABLE_SCOPE = tag_set("table template")
_BLOCK_SCOPE = _SCOPE | BLOCK_TAGS
_PARAGRAPH = tag_set("p")
_FOREIGN = tag_set("math svg")
# Maps a start tag to pairs of (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": [(tag_set("a"), _BLOCK_SCOPE)],
    "li": [(tag_set("li"), _SCOPE | LIST_TAGS)],
    **dict.fromkeys(("dd", "dt"), [(tag_set("dd dt"), _SCOPE | {"dl"})]),
    **dict.fromkeys(("rp", "rt"), [(tag_set("rp rt"), tag_set("ruby"))]),
    **dict.fromkeys(HEADING_TAGS, [(HEADING_TAGS, _BLOCK_SCOPE)]),
    "option": [(tag_set("option"), tag_set("select"))],
    "optgroup": [
        (tag_set("option"), tag_set("select")),
        (tag_set("optgroup"), tag_set("select")),
    ],
    **{
        tag: [
            (target, _TABLE_SCOPE)
            for target in (CELLS, tag_set("caption colgroup"), *extra_targets)
        ]
        for tags, extra_targets in [
            (CELLS, []),
            (["tr"], [tag_set("tr")]),
            (ROW_GROUPS, [ROW_GROUPS]),
        ]
        for tag in tags
    },
}
_TAG_GROUPS = {_SCOPE, _PARAGRAPH, _FOREIGN}.union(*chain(*_IMPLIED_END_TAGS.values()))
_GROUPS_BY_TAG = {
    tag: [group for group in _TAG_GROUPS if tag in group] for tag in chain(*_TAG_GROUPS)
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """Parse a page and return its root element and active ``style`` elements.

    Any string produces a tree; a truncated tag or comment is dropped.
    """
    builder = _TreeBuilder()
    builder.feed(shorten_char_refs(html.replace("\r\n", "\n").replace("\0", "")))
    if not (builder.rawdata.startswith("<") and builder.rawdata[1:]):
        builder.close()
    return builder.root, builder.sheets


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = tag_set(
        "iframe noembed noframes script style textarea title xmp"
    )

    def __init__(self):
        super().__init__()
        self.root = Element("html")
        self.sheets: list[Element] = []
        self._open = [self.root]
        # Stack depths of the open elements, indexed by tag and by tag group.
        self._depths: dict[str | frozenset, list[int]] = defaultdict(lambda: [0])

    def handle_starttag(
        self, tag: str, attrs: Iterable[tuple[str, str | None]]
    ) -> None:
        if tag not in METADATA_TAGS:
            self._leave_head()
        if tag in _TABLE_PARTS and not self._depths["table"][-1]:
            return
        if tag in BLOCK_TAGS:
            self._close(_PARAGRAPH, _SCOPE)
        for target, scope_tags in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(target, scope_tags)
        if (tag == "tr" or tag in CELLS) and self._open[-1].tag == "table":
            self._add(Element("tbody"))
        if tag in CELLS and self._depths["tr"][-1] < self._depths["table"][-1]:
            self._add(Element("tr"))
        self._add(Element(tag, dict(reversed(attrs))))
        if tag == "style" and not (
            self._depths["noscript"][-1] or self._depths["template"][-1]
        ):
            self.sheets.append(self._open[-1])

    def handle_startendtag(
        self, tag: str, attrs: Iterable[tuple[str, str | None]]
    ) -> None:
        self.handle_starttag(tag, attrs)
        if self._depths[_FOREIGN][-1] or tag in self.CDATA_CONTENT_ELEMENTS:
            self._close(tag, _SCOPE)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._close(tag, _SCOPE)):
            self._open[-1].children.append(Element(tag))
        elif tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
            self._close(tag, _TABLE_SCOPE)
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE)
        elif tag not in ("p", "body", "html"):
            self._close(tag, _SCOPE | LIST_TAGS if tag == "li" else _SCOPE)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._leave_head()
        parent = self._open[-1]
        parent.children.append(unescape(data) if parent.tag == "textarea" else data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment regardless of its keyword, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def _leave_head(self) -> None:
        if self._open[-1].tag == "head":
            self._close("head", _SCOPE)

    def _add(self, element: Element) -> None:
        self._open[-1].children.append(element)
        if element.tag not in VOID_TAGS:
            for key in (element.tag, *_GROUPS_BY_TAG.get(element.tag, ())):
                self._depths[key].append(len(self._open))
            self._open.append(element)

    def _close(self, target: str | frozenset, scope_tags: frozenset) -> bool:
        """Close the innermost ``target`` and its descendants; return False if none is in scope."""
        depth = self._depths[target][-1]
        if not depth or depth < self._depths[scope_tags][-1]:
            return False
        while len(self._open) > depth:
            tag = self._open.pop().tag
            for key in (tag, *_GROUPS_BY_TAG.get(tag, ())):
                self._depths[key].pop()
        return True
