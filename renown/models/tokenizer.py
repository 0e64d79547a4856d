"""Uncased WordPiece tokenization for the sentiment models."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.models import WordPiece

from renown.sources.files import read_file

MAX_LENGTH = 512
MAX_VOCABULARY = 1_000_000
PADDING = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"

_MAX_VOCABULARY_FILE_BYTES = 64 << 20
_MAX_WORD_LENGTH = 100
_WORD_CACHE_SIZE = 1 << 18
# Each punctuation mark, ASCII symbol and CJK ideograph is treated as a separate word.
_SINGLE_CHAR_TOKENS = (
    r"\p{P}$+<=>^`|~"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    r"\U00020000-\U0002a6df\U0002a700-\U0002ceaf\U0002f800-\U0002fa1f"
)
_WORD_PATTERN = regex.compile(
    rf"[^\p{{White_Space}}{_SINGLE_CHAR_TOKENS}]+|[{_SINGLE_CHAR_TOKENS}]"
)
_ACCENT_PATTERN = regex.compile(r"\p{Mn}+")
_CONTROL_CHAR_PATTERN = regex.compile(
    r"(?![\t\n\r])[\p{Cc}\p{Cf}\N{REPLACEMENT CHARACTER}]"
)


@dataclass(frozen=True)
class Tokenizer:
    """Longest-match WordPiece tokenizer that runs on the executors."""

    vocabulary: Broadcast[Mapping[str, int]]
    max_length: int = MAX_LENGTH

    @classmethod
    def of(
        cls, spark: SparkSession, token_to_id: dict, max_length: int = MAX_LENGTH
    ) -> Tokenizer:
        """Validate the vocabulary's size and special tokens, then broadcast it."""
        if len(token_to_id) > MAX_VOCABULARY:
            raise ValueError(f"A vocabulary can have at most {MAX_VOCABULARY} tokens")
        if missing := {UNKNOWN, START, END} - token_to_id.keys():
            raise ValueError(f"The vocabulary lacks {sorted(missing)}")
        return cls(spark.sparkContext.broadcast(token_to_id), max_length)

    @classmethod
    def from_table(cls, vocabulary_df: DataFrame) -> Tokenizer:
        """Build a tokenizer from a table with ``token`` and ``token_id`` columns."""
        entries = vocabulary_df.select("token", "token_id").take(MAX_VOCABULARY + 1)
        if len(entries) > MAX_VOCABULARY:
            raise ValueError(
                f"A vocabulary table can have at most {MAX_VOCABULARY} rows"
            )
        return cls.of(vocabulary_df.sparkSession, dict(sorted(entries, reverse=True)))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Build a tokenizer from a file with one token per line, as pretrained models provide."""
        lines = read_file(spark, path, _MAX_VOCABULARY_FILE_BYTES).splitlines()
        return cls.of(
            spark, {line.decode(): token_id for token_id, line in enumerate(lines)}
        )

    def token_ids(self, text: Column) -> Column:
        """Encode text as token ids between [CLS] and [SEP], truncated to fit ``max_length``."""
        start_id = self.vocabulary.value[START]
        end_id = self.vocabulary.value[END]
        max_pieces = self.max_length - 2
        return self._map_pieces(
            text,
            lambda ids: [start_id, *ids[:max_pieces], end_id],
            "array<bigint>",
            pa.list_(pa.int64()),
        )

    def uncut_length(self, text: Column) -> Column:
        """Return the token count before truncation, including [CLS] and [SEP]."""
        return self._map_pieces(text, lambda ids: len(ids) + 2, "int", pa.int32())

    def _map_pieces(
        self,
        text: Column,
        transform: Callable[[list[int]], object],
        sql_type: str,
        arrow_type: pa.DataType,
    ) -> Column:
        vocabulary = self.vocabulary

        @arrow_udf(sql_type)
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _make_wordpiece_encoder(vocabulary.value)
            for batch in batches:
                texts = batch.to_pylist()
                yield pa.array(
                    [None if t is None else transform(encode(t)) for t in texts],
                    arrow_type,
                )

        return tokenize(text)


def _basic_tokenize(text: str) -> list[str]:
    """Split text into lowercase words, stripping accents and control characters."""
    normalized = _CONTROL_CHAR_PATTERN.sub("", text).lower()
    if not normalized.isascii():
        normalized = _ACCENT_PATTERN.sub("", unicodedata.normalize("NFD", normalized))
    return _WORD_PATTERN.findall(normalized)


def _make_wordpiece_encoder(
    vocabulary: Mapping[str, int],
) -> Callable[[str], list[int]]:
    """Return a function that encodes text as token ids. Words repeat, so their ids are cached."""
    model = WordPiece(
        vocabulary, unk_token=UNKNOWN, max_input_chars_per_word=_MAX_WORD_LENGTH
    )

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word)]

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_segment(segment: str) -> list[int]:
        return list(chain.from_iterable(map(encode_word, _basic_tokenize(segment))))

    return lambda text: list(chain.from_iterable(map(encode_segment, text.split(" "))))
