"""Encode batches of text as token ids, with a cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

MEMO_BYTES = 12 << 20
_CHUNKS_PER_CALL = 2048


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE = _byte_mask(b" \t\n\r")
_ALPHANUMERIC = _byte_mask(bytes(byte for byte in range(128) if chr(byte).isalnum()))
_WORD_DELIMITERS = _byte_mask(bytes(range(128))) & ~_ALPHANUMERIC
# Control characters, space, and the UTF-8 lead bytes of other whitespace characters.
_POSSIBLE_WHITESPACE = _byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")


def token_id_dtype(tokenizer_json: str) -> np.dtype:
    """Return the little-endian unsigned dtype (16 or 32 bits) that fits the tokenizer's ids."""
    max_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


class TokenEncoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens.

    Special token strings in the input are treated as ordinary text. Byte-level tokenizers never
    merge across words, so texts are split at word boundaries and each chunk's ids are cached, up
    to ``MEMO_BYTES`` of chunks. Other tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        self._dtype = dtype
        self._known = pa.array([], pa.large_string())
        self._known_ids = self._ask_tokenizer(self._known)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and text boundary offsets. Null texts have no ids."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        text_bytes = np.frombuffer(data, np.uint8)
        splits = (
            _find_safe_split_offsets(text_bytes, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        chunks = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        )
        ids = self._chunk_ids(chunks)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _chunk_ids(self, chunks: pa.Array) -> pa.LargeListArray:
        if self._known.nbytes > MEMO_BYTES:
            # Evict the newer half: the cache is in insertion order, so frequent chunks come early.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_ids = self._ask_tokenizer(dict_encoded.dictionary[num_cached:])
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[num_cached:])

    def _ask_tokenizer(self, chunks: pa.Array) -> pa.LargeListArray:
        ids, lengths = [np.empty(0, self._dtype)], [0]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            texts = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), self._dtype))
        return pa.LargeListArray.from_arrays(np.cumsum(lengths), np.concatenate(ids))


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether the standard byte-level split regex is applied to unmodified input text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer is guaranteed to split.

    It splits where an ASCII letter or digit is followed by non-alphanumeric ASCII, and before the
    last whitespace character preceding a visible character. That whitespace character forms its
    own pre-token, unless it is a space.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = _ALPHANUMERIC[data[:-1]] & _WORD_DELIMITERS[data[1:]]
    ws_pos = np.flatnonzero(_WHITESPACE[data[:-1]])
    last_ws = ws_pos[
        ~_POSSIBLE_WHITESPACE[data[ws_pos + 1]]
        & ~np.isin(ws_pos + 1, offsets, kind="table")
    ]
    is_split[last_ws] = True
    is_split[last_ws[data[last_ws] != ord(" ")] + 1] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)
