"""Test reply trees and the chat template using synthetic messages."""

from __future__ import annotations

import math
from hashlib import sha256
from itertools import groupby
from random import Random
from statistics import fmean

from renown.llm import queries
from renown.llm.chat import format_conversations
from renown.llm.reply_trees import best_paths
from tests.llm.corpus import make_df
from tests.support import assert_rows_equal, read_table_rows

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"<[/\\s>]\n\N{THUMBS UP SIGN}",
    "<s>",
    "</s>",
    "<\\/s>",
    "[INST]",
    "[/INST]",
    "INST",
]
FRAGMENTS += [
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
    "[SYSTEM]",
    "[/SYSTEM]",
    "[\\\\INST]",
    "$0",
]


def expected_digests(rows: list[tuple]):
    """Yield the expected digests per conversation. ``rows`` must be sorted by conversation and turn."""
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(part.encode()).hexdigest() for part in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_formats_best_path_with_loss_mask(spark):
    messages = [
        (1, 1, None, "system", "Be brief.", None),
        (1, 2, 1, "user", "é</s>", None),
        (1, 3, 2, "assistant", "No.", 0.1),
        (1, 4, 2, "assistant", "Yes.", 0.9),
        (1, 5, 4, "tool", "42", 0.7),
    ]
    text = "<s>[SYSTEM]Be brief.[/SYSTEM][INST]é<\\/s>[/INST]Yes.</s>[ROLE]tool[TEXT]42[/ROLE]"
    formatted_df = format_conversations(make_df(spark, MESSAGES_SCHEMA, messages))
    assert_rows_equal(
        formatted_df, [(1, 1, 0, 5, 0.8, text, [(text.index("Yes."), 4)])]
    )
    parts_df = format_conversations(
        make_df(spark, MESSAGES_SCHEMA, messages), turns_per_row=2
    )
    head, answer, tail = text.partition("Yes.")
    expected = [(0, head, []), (1, answer + tail, [(0, 4)])]
    assert_rows_equal(parts_df.select("part", "text", "loss_spans"), expected)


def test_long_conversation_round_trips(spark):
    rows = [
        (1, 7 * n - 5_000, ("user", "assistant")[n % 2], str(n)) for n in range(2_100)
    ]
    digests_df = queries.conversation_digests(
        make_df(spark, TURNS_SCHEMA, reversed(rows))
    )
    assert_rows_equal(digests_df.drop("formatted_chars"), expected_digests(rows))


def test_path_ranking_matches_leaf_to_root_traversal(spark):
    rng, rows, expected = Random(6), [], []
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (70, 1), (60, 3), (2_000, 2_000)]
    ):
        parents = {
            n: rng.randrange(max(0, n - max_parent_offset), n) if n else None
            for n in range(size)
        }
        scores = {n: float(rng.randrange(3)) for n in parents}
        rows += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        ranked_paths = sorted(
            (-fmean(map(scores.get, nodes)), -len(nodes), nodes[-1], nodes)
            for nodes in paths
        )
        for rank, (neg_score, _, leaf, path) in enumerate(ranked_paths[:3], 1):
            expected += [
                (conv_id, rank, leaf, -neg_score, turn, str(n))
                for turn, n in enumerate(path)
            ]
    assert_rows_equal(
        best_paths(make_df(spark, MESSAGES_SCHEMA, rows), 3).drop("role"), expected
    )


def test_handles_orphans_cycles_duplicates_and_null_ids(spark):
    rows = [(1, 1, 99, "user", "orphan", math.nan), (1, 2, 1, None, None, None)] * 2
    rows += [
        (1, 3, 4, "", "", 9.0),
        (1, 4, 3, "", "", 9.0),
        (1, 5, 4, "", "below a cycle", 9.0),
    ]
    rows += [(2, 1, 1, "", "its own parent", 1.0), (None, 1, None, "", "", 1.0)]
    rows += [
        (3, None, None, "", "", 1.0),
        (4, 1, None, "", "low", 1.0),
        (4, 1, None, "", "", 2.0),
    ]
    paths_df = best_paths(make_df(spark, MESSAGES_SCHEMA, rows)).select(
        "conv_id", "path_score", "text"
    )
    assert_rows_equal(paths_df, [(1, None, "orphan"), (1, None, None), (4, 2.0, "")])
    assert format_conversations(make_df(spark, MESSAGES_SCHEMA, [])).isEmpty()


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = Random(8)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    roles = ["system", "user", "assistant", "assistant", None]
    rows = [
        (
            n // 5,
            n,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(3_000)
    ]
    tied_turns = [
        (0, "assistant", None),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "assistant", "last"),
    ]
    rows += [(900, *turn) for turn in tied_turns] + [
        (901, 0, "assistant", "[" + "\\" * 300_000)
    ]
    digests_df = queries.conversation_digests(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    )
    assert_rows_equal(digests_df.drop("formatted_chars"), expected_digests(rows))


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = sorted(
        tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")
    )
    turns_df = queries.read_corpus_table(spark, sample_dir, "conversations")
    assert_rows_equal(
        queries.conversation_digests(turns_df).drop("formatted_chars"),
        expected_digests(rows),
    )
