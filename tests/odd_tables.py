"""Generate a small version of every input table, consisting mostly of edge cases.

All data, including the malformed JSON and text, is synthetic.
"""

from __future__ import annotations

import json
import math
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from renown.schemas import TABLE_SCHEMAS
from renown.sources.tables import table_path
from tests.builders import (
    make_category_select,
    make_comment_entry,
    day,
    make_grid_title,
    make_link_item,
    make_list_title,
)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}
COUNTRIES = [
    ("Japan", 2, 35.68, 139.76),
    ("France", 7, 48.86, 2.35),
    ("Dateline", 0, -17.0, 180.0),
]
PRODUCTS = [
    *["Blue Kettle"] * 6,
    *[
        "blue kettle",
        "Blue Kettle ",
        "007",
        "7",
        "",
        " ",
        "???",
        'a/b: 5% ="*[',
        "é" * 200,
    ],
    *[
        "kettle",
        "DefaultProduct",
        "Red Lamp",
        "lamp red",
        "\U0001f44d lamp",
        "\N{FULLWIDTH TILDE}",
    ],
]
COUNTRY_NAMES = ["Japan", "France", "Dateline"] * 3 + ["france", "France ", ""]
WEIGHTS = {
    "good": 2,
    "bad": -3,
    "not": -1,
    "café": 1,
    "cafe": 4,
    "12": 1,
    "##s": -1,
    "音": 2,
}
STOP_WORDS = ["the", "not", "it's", "is", "a"]
WORD_PIECES = [
    "phone",
    "glass",
    "##es",
    "un",
    "##glass",
    "s",
    "'",
    "!",
    "[",
    "]",
    "x",
    "##x",
    "か",
]
WORDS = [
    *["battery life"] * 8,
    *[
        "good",
        "GOOD",
        "bad",
        "not",
        "the",
        "it's",
        "is",
        "as",
        "a",
        "s",
        "ss",
        "'s",
        "'",
        "''x",
    ],
    *[
        "phone",
        "Phones",
        "phone's",
        "phones'",
        "phone's's",
        "glass",
        "glasses",
        "unglass",
        "glas",
    ],
    *[
        "12",
        "12's",
        "12s",
        "1_2",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "²",
        "_",
        "good_bad",
        "good/bad",
    ],
    *[
        "café",
        "CAFÉ",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "音がか",
        "[CLS]",
        "go\x01od",
        "x" * 101,
    ],
    *[
        "\U0001f44d",
        '"quoted"',
        "back\\slash",
        "go\N{ZERO WIDTH JOINER}od",
        "wow wow wow wow",
    ],
]
BLANKS = [
    None,
    "",
    " ",
    "\t\r\n",
    "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
    "\x85",
    "\x1f",
]
TIMESTAMPS = [
    *["2024-03-09T17:05:00Z", "2023-12-31T23:59:59.999999999Z", "2024-02-29T00:00:00Z"]
    * 3,
    *[
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-13-01T00:00:00Z",
        "2024-03-09",
    ],
    *["2024-03-09T17:05:00Z\n", "2024-03-09T17:05:00.Z", "1582-10-10T00:00:00Z"],
    *["3 weeks ago", None],
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "1",
    '"text"',
    "[]",
    "[{}]",
    "{'items': []}",
    "{} {}",
    "{}x",
]
VIDEO_IDS = ["hot"] * 8 + ["v", "V", *(f"v{i}" for i in range(24))]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of input table ``table_name``."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_edge_case_tables(folder: str, seed: int = 0) -> None:
    """Write every input table as Parquet, with rows in random order."""
    generator = _EdgeCaseRowGenerator(seed)
    for table_name in TABLE_SCHEMAS:
        rows = list(getattr(generator, table_name)())
        generator.shuffle(rows)
        pq.write_table(
            make_arrow_table(table_name, rows), table_path(folder, table_name)
        )


class _EdgeCaseRowGenerator(Random):
    """Random row generator with a method named after each input table."""

    def text(self) -> str | None:
        if self.random() < 0.12:
            return self.choice(BLANKS)
        length = self.choice([1, 2, 3, 5, 8, 13] * 8 + [600])
        separators = self.choices(
            [" ", " ", ", ", "! ", "\r\n", "\N{NO-BREAK SPACE}"], k=length
        )
        return "".join(self.choice(WORDS) + separator for separator in separators)

    def document(self, value: object) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        if self.random() < 0.05:
            return text[: self.randrange(len(text))]
        return self.choice(INVALID_JSON_OBJECTS) if self.random() < 0.05 else text

    def entries(self, entries: list) -> object:
        malformed = [None, 1, "x", [], {}, {"id": "x", "snippet": []}]
        entries = [
            self.choice(malformed) if self.random() < 0.08 else entry
            for entry in entries
        ]
        return self.choice([None, {}, "[]"]) if self.random() < 0.04 else entries

    def countries(self):
        return COUNTRIES

    def lexicon(self):
        tokens = dict.fromkeys(
            ["[PAD]", "[UNK]", "[CLS]", "[SEP]", *WEIGHTS, *STOP_WORDS, *WORD_PIECES]
        )
        for position, token in enumerate(tokens):
            yield 3 * position, token, WEIGHTS.get(token, 0), token in STOP_WORDS

    def product_requests(self):
        for request_id in range(50):
            name = self.choice([*PRODUCTS, None, None])
            default = self.choice([None, "kettle"])
            status = self.choice(["success"] * 4 + ["failed", "Success"])
            finished_at = self.choice(
                [None, day(-40), day(1.5), day(15), day(15), day(15.00001)]
            )
            yield 7 * request_id, name, default, day(
                self.randrange(9)
            ), status, finished_at

    def videos(self):
        coords = [
            (35.7, 139.8),
            (49.75, 2.35),
            (49.77, 2.35),
            (-17.2, -179.6),
            (-17.0, 179.5),
        ] * 3
        coords += [
            (None, 2.35),
            (0.0, 0.0),
            (48.86, 362.35),
            (math.nan, 2.35),
            (math.inf, 2.35),
        ]
        for video_id in [*sorted(set(VIDEO_IDS)), *(f"w{i}" for i in range(90))]:
            title = self.choice(
                [None, "KETTLE, blue!", "blue", *PRODUCTS, "red 007 lamp kettle"]
            )
            relevance = self.choice([None, math.nan, 0.5, 0.5, 0.9, 0.0, -math.inf])
            yield from [
                (video_id, title, *self.choice(coords), relevance)
            ] * self.choice([1, 1, 2])

    def search_responses(self):
        for response_id in range(120):
            ids = self.choices([*VIDEO_IDS, "unsaved", None], k=self.randrange(9))
            body = self.document(
                {"items": self.entries([{"id": {"videoId": i}} for i in ids])}
            )
            product = self.choice(PRODUCTS[:-3])
            country = self.choice(COUNTRY_NAMES)
            yield response_id, product, country, day(self.randrange(2)), body

    def comment_pages(self):
        fetch_ids = iter(self.sample(range(10_000), 2_000))
        for video_id in sorted(set(VIDEO_IDS)):
            last_page = 30 if video_id == "hot" else self.choice([1, 1, 2, 4, 7])
            errors = [None] * 25 + ["", "CommentsDisabled", "403 commentsDisabled"] * (
                last_page < 30
            )
            for page_no in [*range(1, last_page + 1), 4095, 4096, 2**31 - 1][
                : last_page + self.randrange(4)
            ]:
                for _ in range(self.choice([1] * 12 + [0, 2, 3])):
                    next_token = f"t{page_no + 1}" if page_no < last_page else None
                    next_token = self.choice(
                        [next_token] * 8 + ["t2", "t4", "t4095", "lost"]
                    )
                    count = self.choice([0, 1, 3, 8, 15, 22])
                    entries = [
                        make_comment_entry(self.text(), self.choice(TIMESTAMPS))
                        for _ in range(count)
                    ]
                    body = self.document(
                        {"nextPageToken": next_token, "items": self.entries(entries)}
                    )
                    page_token = self.choice([f"t{page_no}"] * 12 + [None, "t2"])
                    fetched_at = day(self.randrange(2))
                    error = self.choice(errors)
                    yield next(
                        fetch_ids
                    ), video_id, page_no, page_token, fetched_at, body, error

    def topic_records(self):
        def serialize_random_subset(fields: dict) -> bytes | None:
            names = self.sample(sorted(fields), len(fields))
            text = self.document(
                {name: fields[name] for name in names if self.random() < 0.95}
            )
            return None if text is None else text.encode()

        indexes = [*range(25), *range(5), -1, 2**62, 2**63, "3", 1.0, None, [1]]
        run_ids = [1, 2, 2, 2**40, 2**40, 2**40, -1, "9", 2.5, 2**70, {"a": 1}]
        other_texts = ["good", 12, True, {"b": [1], "a": "bad"}]
        for i in range(700):
            key = {
                "index": self.choice(indexes),
                "product": self.choice([*PRODUCTS[2:], None, 7]),
                "run_id": self.choice(run_ids),
            }
            value = {
                "text": self.choice([self.text()] * 12 + other_texts),
                "country": self.choice([*COUNTRY_NAMES, None]),
                "updated_at": self.choice(TIMESTAMPS),
                "Text": "bad",
            }
            payload = serialize_random_subset(key), serialize_random_subset(value)
            for partition_no in self.sample(range(3), self.choice([1, 1, 1, 2])):
                yield partition_no, 3 * i + self.randrange(2), day(
                    self.randrange(9)
                ), *payload

    def stored_comments(self):
        products = PRODUCTS[:10] + PRODUCTS[13:15] + PRODUCTS[-2:]
        for seq in [
            *range(-20, 900),
            *(self.getrandbits(63) for _ in range(80)),
            -(2**63),
        ]:
            country = self.choice([*COUNTRY_NAMES, None])
            sentiment = self.choice([0, 0, 0, 1, 1, 1, None, 2])
            yield self.choice(products), seq, self.text(), country, self.choice(
                TIMESTAMPS
            ), sentiment
        yield "only nulls", 0, None, None, None, None
        yield "one word", 0, "wow wow wow", "Japan", None, None

    def labelled_reviews(self):
        for review_id in self.sample(range(-50, 900), 160):
            polarity = self.choice([1, 2] * 6 + [None, 0, 3])
            yield review_id, polarity, self.choice(
                [None, "", "null", 'a,"b"']
            ), self.text()

    def model_io(self):
        logit_values = [0.5, 0.5, -1.25, 2.0, 0.0, -0.0, 900.0, -900.0] * 3
        logit_values += [None, math.nan, math.inf, -math.inf]
        for row_id in range(150):
            token_ids = self.choice([None, [], [2, 5, 3, 0, 0], [0, None, 7, -1]])
            logits = self.choices(logit_values, k=self.choice([2] * 9 + [0, 1, 3]))
            label = self.choice([0, 1] * 5 + [None, 2])
            yield row_id, self.choice("aA"), self.randrange(3), token_ids, logits, label
        yield 150, "never evaluated", 1, None, None, 1

    def category_urls(self):
        for _ in range(24):
            site = self.choice(["https://a.example", "https://b.example"])
            url = self.choice(
                [None, f"{site}/unsaved", *(f"{site}/{page}" for page in range(6))]
            )
            yield site, self.choice(
                ["All", "Home", "Home", "home", "  Garden", "A & B"]
            ), url

    def catalog_pages(self):
        save_ids = iter(range(10_000))
        for site in ("https://a.example", "https://b.example"):
            home_html = make_category_select(
                ["Home", "\n Home ", "&nbsp;&nbsp;Garden", "A &amp;\tB"]
            )
            yield next(save_ids), f"{site}/", site, day(0), home_html
            for page in [*range(40), *self.choices(range(40), k=15)]:
                targets = [page + 1, page + 1, page + 2, page, self.randrange(45)]
                html_parts = [
                    make_link_item(
                        self.choice(["A", "B", " <b>C</b> ", ""]),
                        f"/{self.choice(targets)}",
                    )
                    for _ in range(self.choice([0, 0, 1, 3, 4]))
                ]
                titles = self.choices(
                    [*PRODUCTS, "Blue <b>Kettle</b>"], k=self.randrange(5)
                )
                html_parts += [
                    self.choice([make_grid_title, make_list_title])(title)
                    for title in titles
                ]
                html = self.choice(
                    ["".join(html_parts)] * 12 + [None, "<p>Blocked</p>"]
                )
                yield next(save_ids), f"{site}/{page}", site, day(
                    self.randrange(3)
                ), html
