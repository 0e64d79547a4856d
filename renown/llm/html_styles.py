"""Resolves the CSS that controls whether and how an element renders, from stylesheets and inline styles.

A rule is applied if its selector is a tag, a class or an id, or a tag with a class or id. Any other
rule depends on the screen or on the element's context. Such rules can unhide text but never hide
it, so text is kept when its visibility is uncertain.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

from renown.llm.html_tree import Element, tag_set

# Pages hide these only until a script has run.
_ROOT_TAGS = tag_set("body html")
_HIDING_VALUES = ("none", "hidden", "collapse")
_SCREEN_MEDIA = ("", "all", "screen")

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_SIMPLE_SELECTOR = re.compile(r"\*?([\w-]*)([.#][\w-]+)?")
_COMBINATOR = re.compile(r"[\s>+~]+")


class _StyleValue(NamedTuple):
    """A CSS property value, ordered by cascade precedence. The greatest one applies."""

    important: bool
    specificity: float
    order: int
    value: str


class Styles:
    """Indexes a page's ``style`` rules by selector, for direct lookup by tag, id and class."""

    def __init__(self, sheets: Iterable[Element]):
        self._by_selector: dict[str, dict[str, _StyleValue]] = defaultdict(dict)
        rules = chain.from_iterable(map(_parse_rules, sheets))
        for order, (selectors, declarations, is_conditional) in enumerate(rules):
            if styles := _parse_declarations(declarations, order):
                for selector in selectors.split(","):
                    self._add(selector.strip(), styles, is_conditional)

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's ``display``, ``visibility`` and ``white-space`` values, where set."""
        attributes = element.attributes
        resolved = (
            _parse_declarations(attributes["style"]) if attributes.get("style") else {}
        )
        if self._by_selector and element.tag not in _ROOT_TAGS:
            classes = [f".{name}" for name in (attributes.get("class") or "").split()]
            for name in ("", f"#{attributes.get('id') or ''}", *classes):
                for selector in (name, element.tag + name):
                    _merge_by_precedence(
                        resolved, self._by_selector.get(selector, {}).items()
                    )
        return {name: style.value for name, style in resolved.items()}

    def _add(
        self, selector: str, styles: dict[str, _StyleValue], is_conditional: bool
    ) -> None:
        subject = _SIMPLE_SELECTOR.match(_COMBINATOR.split(selector)[-1])
        always_applies = selector and subject[0] == selector and not is_conditional
        subject_styles = self._by_selector[subject[1].lower() + (subject[2] or "")]
        for name, style in styles.items():
            ranked_style = style._replace(specificity=_specificity(selector))
            if always_applies or style.value == "visible":
                _merge_by_precedence(subject_styles, [(name, ranked_style)])
            elif name != "white-space" and style.value not in _HIDING_VALUES:
                _merge_by_precedence(
                    subject_styles, [(name, ranked_style._replace(value="revert"))]
                )


def _specificity(selector: str) -> int:
    """Compute CSS specificity: ids first, then classes, attributes and pseudo-classes, then tags."""
    tag_count = sum(part[:1].isalpha() for part in _COMBINATOR.split(selector))
    return (
        10_000 * selector.count("#") + 100 * sum(map(selector.count, ".[:")) + tag_count
    )


def _parse_rules(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, declarations, is_conditional)`` for each rule in a stylesheet."""
    is_screen_media = (
        sheet.attributes.get("media") or ""
    ).strip().lower() in _SCREEN_MEDIA
    source = "".join(child for child in sheet.children if isinstance(child, str))
    open_blocks = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", source)):
        if brace == "{":
            open_blocks.append(text.rpartition(";")[2])
        elif open_blocks:
            yield open_blocks.pop(), text, bool(open_blocks) or not is_screen_media


def _parse_declarations(declarations: str, order: int = 0) -> dict[str, _StyleValue]:
    """Parse a declaration list into property values with inline-style specificity."""
    styles = {}
    for name, value, important in _DECLARATION.findall(declarations.lower()):
        if important or name not in styles or not styles[name].important:
            styles[name] = _StyleValue(bool(important), math.inf, order, value)
    return styles


def _merge_by_precedence(
    styles: dict[str, _StyleValue], updates: Iterable[tuple[str, _StyleValue]]
) -> None:
    for name, style in updates:
        styles[name] = max(style, styles.get(name, style))
