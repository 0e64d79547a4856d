"""Batch tokenization of texts into 64-bit word and word n-gram hashes.

A word is a maximal run of letters, combining marks and digits, converted to lowercase.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class TokenizedTexts:
    """Flattened, dictionary-encoded words. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words, treating null texts as empty."""
        # Deduplicate whitespace-separated chunks so the expensive steps process each only once.
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = chunks.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(
            pc.utf8_lower(encoded.dictionary), _WORD_SEPARATOR
        )
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        words = parts.flatten().filter(is_word).dictionary_encode()
        offsets = np.concatenate([[0], np.cumsum(is_word)])[parts.offsets.to_numpy()]
        chunk_codes = pa.LargeListArray.from_arrays(offsets, words.indices).take(
            encoded.indices
        )
        return cls(
            words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(),
            chunk_codes.flatten().to_numpy(),
            chunk_codes.offsets.to_numpy()[chunks.offsets.to_numpy()],
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.codes
        ]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        lengths = np.diff(self.offsets)
        return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def ends_ngram(self, n: int) -> np.ndarray:
        """Return a mask of the words preceded by at least ``n - 1`` words in the same text."""
        is_complete = np.ones(len(self.codes) + n, bool)
        for position in range(n - 1):
            is_complete[self.offsets + position] = False
        return is_complete[: len(self.codes)]

    def ngram_keys(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each word. Use ``ends_ngram`` to select the valid ones."""
        keys = self.hashes
        for _ in range(n - 1):
            keys = np.roll(keys, 1)
            keys *= _ODD_MULTIPLIER
            keys ^= keys >> np.uint64(29)
            keys += self.hashes
        return keys
