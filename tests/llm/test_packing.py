"""Test Hilbert keys, token encoding and sequence packing with exact round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from renown.llm import queries
from renown.llm.hilbert import hilbert_keys
from renown.llm.packing import pack_documents
from renown.llm.token_ids import TokenEncoder, token_id_dtype
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows_equal, override_session_settings, read_table_rows
from tests.test_lost_tasks import fail_first_task_attempt

FRAGMENTS = [
    *"a1 .'\n\t\r\x0b\x1cé\xa0\x85音",
    "  ",
    "'s",
    "'ll",
    "the",
    "\n\n",
    "<|endoftext|>",
]
FRAGMENTS += ["\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\N{THUMBS UP SIGN}"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    tokenizer_json = Path(queries.tokenizer_file()).read_text(encoding="utf-8")
    return TokenEncoder(tokenizer_json, token_id_dtype(tokenizer_json))


def encode_texts(encoder: TokenEncoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)) == {1}


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_splitting_at_word_boundaries_matches_reference_tokenizer(
    encoder, plain_ids, texts
):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_full_cache_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr("renown.llm.token_ids.MEMO_BYTES", 10)
    for text in ["one two three four", "four five one", "six two"]:
        assert encode_texts(encoder, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = Path(queries.tokenizer_file()).with_name("word_bpe_49k.json")
    texts = ["It's  A test.\n", ""]
    tokenizer_json = path.read_text(encoding="utf-8")
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(TokenEncoder(tokenizer_json, np.dtype("<u4")), texts) == [
        e.ids for e in expected
    ]


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, plain_ids):
    rows = make_edge_case_documents() + [(n, "the same text") for n in range(300)]
    packing = pack_documents(
        documents(spark, rows), queries.tokenizer_file(), 50, end_id=50_256
    )
    sequences = sorted(packing.sequences(pad_id=7).collect())
    assert {row.tokens for row in sequences[:-1]} == {50}
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), packing.dtype)
    *encoded_docs, padding = np.split(
        token_stream, np.flatnonzero(token_stream == 50_256) + 1
    )
    assert padding.tolist() == [7] * (50 - sequences[-1].tokens)
    assert sorted(ids[:-1].tolist() for ids in encoded_docs) == sorted(
        plain_ids(row[1]) for row in rows
    )

    shuffled_df = fail_first_task_attempt(documents(spark, rows).repartition(3))
    with override_session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repacked = pack_documents(
            shuffled_df, queries.tokenizer_file(), 50, end_id=50_256
        )
        assert_rows_equal(repacked.pieces, packing.pieces.collect())
    assert (
        pack_documents(documents(spark, []), queries.tokenizer_file())
        .sequences()
        .isEmpty()
    )


@pytest.mark.parametrize(("rows", "ids"), [(3, [0, 0, 0, 7, 7, 7]), (4, [0, 0, 0, 0])])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, rows, ids):
    packing = pack_documents(
        documents(spark, [(1, "")] * rows), queries.tokenizer_file(), 6
    )
    assert (
        np.frombuffer(packing.sequences(pad_id=7).first().ids, packing.dtype).tolist()
        == ids
    )


def test_packing_clusters_documents_by_topic(spark):
    topics = [
        "cat dog bird fish horse",
        "red green blue black white",
        "one two three four five",
    ]
    rng = Random(2)
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=200))) for n in range(90)]
    pieces_df = pack_documents(documents(spark, rows), queries.tokenizer_file()).pieces
    topic_order = [
        row.doc_id % 3 for row in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert len(list(groupby(topic_order))) <= 9


def test_query_packs_every_token_exactly_once(spark, small_dir, plain_ids):
    rows = read_table_rows(small_dir, "documents")
    token_ids = {row["doc_id"]: plain_ids(row["text"]) + [0] for row in rows}
    doc_offsets = Counter()
    seq_lengths = defaultdict(int)
    for row in (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (row.start, row.offset) == (
            doc_offsets[row.doc_id],
            seq_lengths[row.sequence_id],
        )
        piece = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(piece),
            len(token_ids[row.doc_id]),
        )
        doc_offsets[row.doc_id] += row.length
        seq_lengths[row.sequence_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert list(seq_lengths) == list(range(len(seq_lengths))) and set(
        list(seq_lengths.values())[:-1]
    ) == {1024}
