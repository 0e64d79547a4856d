"""Test SimHash grouping against an all-pairs fingerprint comparison."""

from __future__ import annotations

import re
from itertools import accumulate
from operator import xor
from random import Random

import pytest
import xxhash
from hypothesis import example, given
from hypothesis import strategies as st

from renown.llm import queries
from renown.llm.components import find_component_roots
from renown.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from renown.sources.scratch import materialize
from tests.llm.corpus import documents, make_df, make_edge_case_documents, generate_text
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    override_session_settings,
    read_table_rows,
)


def unsigned_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def expected_component_ids(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                n
                for n, other in fingerprints.items()
                if (current ^ other).bit_count() <= max_distance
            ]
            frontier += [n for n in neighbours if n not in component_ids]
            component_ids |= dict.fromkeys(neighbours, root_id)
    return component_ids


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30))
@example("one two three four")
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) == to_signed_int64(unsigned_fingerprint(text))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_grouping_matches_brute_force_on_random_walk_fingerprints(spark, distance):
    rng, values = Random(distance), []
    for _ in range(30):
        bits = [*rng.sample(range(63), 7), 63]
        flip_masks = [
            sum(1 << bit for bit in rng.sample(bits, size % 5)) for size in range(6)
        ]
        values += accumulate(flip_masks, xor, initial=rng.getrandbits(64))
    fingerprints = dict(zip(rng.sample(range(1_000), len(values)), values))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    groups_df = group_fingerprints(
        make_df(spark, "doc_id bigint, fingerprint bigint", rows), distance
    )
    assert_rows_equal(
        groups_df.drop("fingerprint"),
        expected_component_ids(fingerprints, distance).items(),
    )


def test_chain_and_star_graphs_each_have_one_component_root(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(9_000, node) for node in range(1_000, 4_000)]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "high bigint, low bigint")
    )
    star_roots = [(node, 1_000) for node in [*range(1_001, 4_000), 9_000]]
    assert_rows_equal(roots_df, [(node, 0) for node in range(1, 200)] + star_roots)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_documents() + [
        (7, generate_text(904, 70_000).upper() + " more"),
        (None, generate_text(905, 40)),
    ]
    group_ids = [900, 900, 900, 903, 7, 905, 905, None, 900, 7, 905]
    expected = [
        (doc_id, to_signed_int64(unsigned_fingerprint(text)), group_id)
        for (doc_id, text), group_id in zip(rows, group_ids, strict=True)
    ]
    assert_rows_equal(find_near_duplicate_groups(documents(spark, rows)), expected)
    retained_rows = {row for row in rows if row[0] in (900, 903, 905, 7, None)}
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, retained_rows).collect(),
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    first, second, third = sorted(generate_text(seed, 40) for seed in range(3))
    retained_rows = [(1, first), (2, second), (2, third)]
    docs_df = documents(spark, [*retained_rows, (2, first), (2, third), (3, second)])
    assert_rows_equal(
        drop_near_duplicates(docs_df), documents(spark, retained_rows).collect()
    )
    assert (
        drop_near_duplicates(documents(spark, [(1, first), (1, first.upper())])).count()
        == 1
    )


def test_repeated_rows_are_deduplicated_before_texts_are_shuffled(spark):
    docs_df = spark.range(5_000).selectExpr(
        "1L AS doc_id", "'a b c' AS text", "map(1, id) AS tags"
    )
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        deduplicated_df = drop_near_duplicates(materialize(docs_df))
        assert [tuple(row) for row in deduplicated_df.collect()] == [
            (1, "a b c", {1: 0})
        ]
        assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


def test_query_groups_every_document(spark, small_dir):
    rows = read_table_rows(small_dir, "documents")
    fingerprints = {row["doc_id"]: unsigned_fingerprint(row["text"]) for row in rows}
    group_ids = expected_component_ids(fingerprints, 2)
    assert len(set(group_ids.values())) < len(rows)
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, small_dir), expected)
