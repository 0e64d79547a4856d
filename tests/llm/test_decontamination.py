"""Test benchmark decontamination against all-pairs alignment, using synthetic texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from renown.llm import queries
from renown.llm.alignment import local_alignment
from renown.llm.bloom import build_bloom_filter
from renown.llm.decontamination import Decontaminator
from tests.llm.corpus import documents, make_df, make_edge_case_documents, generate_text
from tests.support import assert_rows_equal, read_table_rows


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def reference_alignment_score(pattern, text) -> int:
    scores = defaultdict(int)
    for i, pattern_token in enumerate(pattern):
        for j, text_token in enumerate(text):
            diagonal = scores[i - 1, j - 1] + (2 if pattern_token == text_token else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_local_alignment_matches_reference(pattern, text):
    score, start, end = local_alignment(np.array(pattern), np.array(text))
    assert (
        score
        == reference_alignment_score(pattern, text)
        == reference_alignment_score(pattern, text[start:end])
    )


@pytest.mark.parametrize(("slots", "strangers"), [(1, 1.0), (1 << 12, 0.01)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, slots, strangers
):
    hashes_df = spark.range(4_000).selectExpr("id", "xxhash64(id) AS key")
    might_contain = build_bloom_filter(
        hashes_df.filter("id < 2000").select("key"), slots
    )
    member_hits, non_member_hits = np.split(
        might_contain(hashes_df.orderBy("id").toArrow()["key"].to_numpy()), 2
    )
    assert member_hits.all() and non_member_hits.mean() <= strangers


def test_detects_near_duplicates_and_ignores_incidental_overlap(spark):
    items = {n: generate_text(100 + n, 40).split() for n in range(3)}
    first, second, third = items.values()
    injected_passages = [
        first,
        [word if i % 4 else "other" for i, word in enumerate(first)],
        [word for i, word in enumerate(second) if i % 6],
        [f"{word} um" if i % 5 == 0 else word for i, word in enumerate(second)],
        third[10:24] + ["and"] + first,
        third[:6],
        sorted(third),
    ]
    rows = [
        (n, " ".join([generate_text(n, 300), *words, generate_text(-n, 50)]))
        for n, words in enumerate(injected_passages)
    ]
    scores = [
        (n, k, reference_alignment_score(items[k], text.split()))
        for n, text in rows
        for k in items
    ]
    expected = [
        (n, item_id, score, score / 80) for n, item_id, score in scores if score >= 26
    ]
    assert {row[0] for row in expected} == {0, 1, 2, 3, 4}
    benchmark_df = benchmark(
        spark, [(n, ", ".join(words).upper()) for n, words in items.items()]
    )
    matches_df = Decontaminator().find(documents(spark, rows), benchmark_df)
    assert_rows_equal(matches_df.drop("start_word", "end_word"), expected)


def test_detects_heavily_duplicated_item_despite_shared_prefix(spark):
    shared_prefix = "which of the following answers is right"
    items = [(n, f"{shared_prefix} {generate_text(100 + n, 20)}") for n in range(12)]
    rows = [(n, items[3][1]) for n in range(500)] + [
        (500, f"{shared_prefix} {generate_text(1, 20)}")
    ]
    matches_df = Decontaminator().find(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(matches_df, [(n, 3, 54, 1.0, 0, 27) for n in range(500)])


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = generate_text(99, 60)
    items = [(n, f"{passage} {generate_text(100 + n, 10)}") for n in range(12)]
    clean_row = (2, generate_text(2, 80))
    rows = [(0, passage), (1, items[5][1]), clean_row]
    documents_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    expected = [
        (n, k, reference_alignment_score(item.split(), text.split()))
        for n, text in rows[:2]
        for k, item in items
    ]
    assert_rows_equal(
        Decontaminator()
        .find(documents_df, benchmark_df)
        .select("doc_id", "item_id", "score"),
        expected,
    )
    clean_df = Decontaminator().drop_contaminated(documents_df, benchmark_df)
    assert_rows_equal(clean_df.select("doc_id", "text"), [clean_row])


def test_rare_shared_passage_does_not_displace_item_specific_seeds(spark):
    passage = " ".join(f"rare{n}" for n in range(60))
    questions = [" ".join(f"plain{n}x{k}" for k in range(15)) for n in range(12)]
    benchmark_df = benchmark(
        spark, [(n, f"{passage} {question}") for n, question in enumerate(questions)]
    )
    matches_df = Decontaminator().find(
        documents(spark, [(0, questions[3])]), benchmark_df
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id", "score"), [(0, 3, 30)])


def test_handles_edge_case_rows(spark):
    item = generate_text(100, 20)
    short_item = "seven rare birds sang"
    benchmark_df = benchmark(
        spark,
        [(2, item), (1, item), (None, short_item), (3, None), (4, ""), (5, "w1x")],
    )
    contaminated_rows = [
        (1, f"{generate_text(1, 70_000)} {item}"),
        (2, f"{item} {item}"),
        (2, item),
        (3, short_item),
    ]
    documents_df = documents(spark, contaminated_rows + make_edge_case_documents())
    expected = [
        (1, 1, 40, 1.0, 70_000, 70_020),
        (2, 1, 40, 1.0, 0, 20),
        (3, None, 8, 1.0, 0, 4),
    ]
    assert_rows_equal(Decontaminator().find(documents_df, benchmark_df), expected)
    clean_rows = [(900, None), (905, "clean"), (905, "clean")]
    clean_df = Decontaminator().drop_contaminated(
        documents(spark, [*clean_rows, (None, item)]), benchmark_df
    )
    assert_rows_equal(clean_df, documents(spark, clean_rows).collect())


def test_keeps_clean_rows_sharing_an_id_with_contaminated_rows(spark):
    item = generate_text(100, 20)
    clean_rows = [(1, generate_text(1, 30)), (1, None), (None, generate_text(2, 30))]
    documents_df = documents(spark, [*clean_rows, (1, item), (None, item)])
    clean_df = Decontaminator().drop_contaminated(
        documents_df, benchmark(spark, [(1, item)])
    )
    assert_rows_equal(clean_df, documents(spark, clean_rows).collect())


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c")]), ([(1, "a b c")], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert (
        Decontaminator().find(documents(spark, rows), benchmark(spark, items)).isEmpty()
    )


def test_query_finds_all_exact_matches(spark, sample_dir):
    def read_tokenized_texts(table_name: str, id_col: str) -> dict[int, list[str]]:
        rows = read_table_rows(sample_dir, table_name)
        return {
            row[id_col]: regex.findall(r"[\p{L}\p{M}\p{N}]+", row["text"].lower())
            for row in rows
        }

    doc_tokens = read_tokenized_texts("documents", "doc_id")
    item_tokens = read_tokenized_texts("benchmark", "item_id")
    normalized_texts = {n: " ".join(words) for n, words in doc_tokens.items()}
    exact_matches = {
        (n, k)
        for k in item_tokens
        for n in doc_tokens
        if " ".join(item_tokens[k]) in normalized_texts[n]
    }
    matches = queries.benchmark_copies(spark, sample_dir).collect()
    assert exact_matches and exact_matches <= {row[:2] for row in matches}
    for doc_id, item_id, score, _, start, end in matches:
        assert (
            score
            == reference_alignment_score(
                item_tokens[item_id], doc_tokens[doc_id][start:end]
            )
            >= 16
        )
