"""Brute-force reference implementations, written independently of the library, of logic SQL cannot express."""

from __future__ import annotations

import re
import string
import unicodedata
from collections import deque
from html.parser import HTMLParser
from itertools import groupby
from xml.etree.ElementTree import TreeBuilder

from renown.functions.markup import DEFAULT_SELECTORS
from tests.support import read_table_rows


def is_blank(text: str | None) -> bool:
    return all(char.isspace() and char not in "\x1c\x1d\x1e\x1f" for char in text or "")


def words(text: str) -> list[str]:
    char_groups = groupby(
        text.lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(chars) for is_word, chars in char_groups if is_word]


def read_valid_reviews(tables_dir: str) -> list[dict]:
    reviews = read_table_rows(tables_dir, "labelled_reviews")
    return [
        row
        for row in reviews
        if row["polarity"] in (1, 2) and not is_blank(row["reviews"])
    ]


class ReferenceWordPieceTokenizer:
    """Uncased WordPiece tokenizer that processes text one character at a time."""

    def __init__(self, tables_dir: str) -> None:
        self.ids = {
            row["token"]: row["token_id"]
            for row in read_table_rows(tables_dir, "lexicon")
        }

    def pieces(self, text: str) -> list[int]:
        cleaned_text = "".join(
            char
            for char in text.replace("\N{REPLACEMENT CHARACTER}", "")
            if char in "\t\n\r" or unicodedata.category(char) not in ("Cc", "Cf")
        )
        normalized_text = ""
        for char in unicodedata.normalize("NFD", cleaned_text.lower()):
            category = unicodedata.category(char)
            is_cjk = unicodedata.name(char, "").startswith("CJK UNIFIED")
            if is_cjk or category[0] == "P" or char in string.punctuation:
                normalized_text += f" {char} "
            elif category != "Mn":
                normalized_text += char
        return [
            token_id for word in normalized_text.split() for token_id in self._cut(word)
        ]

    def model_input(self, text: str) -> list[int]:
        return [self.ids["[CLS]"], *self.pieces(text)[:510], self.ids["[SEP]"]]

    def _cut(self, word: str) -> list[int]:
        token_ids, remaining = [], word
        while remaining:
            prefix = "##" if token_ids else ""
            match_lengths = [
                length
                for length in range(1, len(remaining) + 1)
                if prefix + remaining[:length] in self.ids
            ]
            if not match_lengths or len(word) > 100:
                return [self.ids["[UNK]"]]
            token_ids.append(self.ids[prefix + remaining[: match_lengths[-1]]])
            remaining = remaining[match_lengths[-1] :]
        return token_ids


class _ElementTreeParser(HTMLParser):
    """Parse HTML into an element tree. Assumes all elements are closed."""

    def __init__(self, markup: str) -> None:
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<page>{markup}</page>")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))
        if tag in ("br", "img", "input", "meta"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


class PageSnapshot:
    """A snapshot of a shop page, with fields extracted from its full element tree."""

    def __init__(self, row: dict) -> None:
        self.url = row["url"]
        self.site = row["site"]
        self.save_id = row["save_id"]
        self.fetched_at = row["fetched_at"]
        root = _ElementTreeParser(row["html"] or "").root
        self.categories = [
            re.sub(r"[ \t\r\n]+", " ", option.text).strip(" ").replace("\xa0", " ")
            for option in root.findall(
                f".//*[@id='{DEFAULT_SELECTORS.category_box_id}']//option"
            )
        ]
        self.links = []
        for item in root.iter("li"):
            label = item.find(".//span[@dir='auto']")
            anchor = item.find(".//a")
            has_link_class = (
                DEFAULT_SELECTORS.link_item_class in item.get("class", "").split()
            )
            if (
                has_link_class
                and label is not None
                and anchor is not None
                and "href" in anchor.attrib
            ):
                name = "".join(label.itertext()).strip()
                self.links.append((name, self.site + anchor.get("href")))
        self.menu = dict(self.links)
        grid_titles, list_titles = (
            [
                (layout, "".join(text.strip() for text in span.itertext()))
                for span in root.iter("span")
                if span.get("class")
                == getattr(DEFAULT_SELECTORS, f"{layout}_title_classes")
            ]
            for layout in ("grid", "list")
        )
        self.titles = grid_titles or list_titles
        self.products = {title for _, title in self.titles if title}


class ReferenceShopCrawler:
    """Page-by-page crawler over the shop snapshots in a directory of tables."""

    def __init__(self, tables_dir: str) -> None:
        snapshots = map(PageSnapshot, read_table_rows(tables_dir, "catalog_pages"))
        self.saves = sorted(snapshots, key=lambda page: (page.fetched_at, page.save_id))
        self.current = {page.url: page for page in self.saves}
        self.landings = {
            (row["site"], row["category"], row["url"])
            for row in read_table_rows(tables_dir, "category_urls")
            if row["url"] is not None
            and row["category"] in self.at(row["site"] + "/").categories[1:]
        }

    def at(self, url: str) -> PageSnapshot:
        empty_row = dict.fromkeys(["url", "site", "save_id", "fetched_at", "html"])
        return self.current.get(url) or PageSnapshot(empty_row)

    def paths(self) -> set[tuple]:
        return {
            (site, category, level2_name, level3_name, listing_url)
            for site, category, landing_url in self.landings
            for level2_name, url in self.at(landing_url).menu.items()
            for level3_name, listing_url in (self.at(url).menu or {None: url}).items()
        }

    def catalog(self) -> set[tuple]:
        return {
            (*path, title)
            for *path, url in self.paths()
            for title in self.at(url).products
        }

    def crawl(self) -> dict[tuple, int]:
        depths = dict.fromkeys(self.landings, 0)
        queue = deque(self.landings)
        while queue:
            *category_key, url = node = queue.popleft()
            for target_url in self.at(url).menu.values():
                if (*category_key, target_url) not in depths:
                    depths[(*category_key, target_url)] = depths[node] + 1
                    queue.append((*category_key, target_url))
        return depths
