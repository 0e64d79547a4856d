"""Test Stupid Backoff scores against a dictionary-based reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from renown.llm import queries
from renown.llm.backoff import StupidBackoff
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_rows_equal, read_table_rows
from tests.test_lost_tasks import fail_first_task_attempt


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def count_ngrams(texts, order: int) -> Counter:
    """Count all n-grams up to ``order``, including the empty n-gram once per word."""
    return Counter(
        words[end - n : end]
        for words in map(tokenize_words, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def expected_scores(rows, corpus=None, order: int = 3):
    corpus_counts = count_ngrams(
        [text for _, text in (rows if corpus is None else corpus)], order
    )
    for doc_id, text in rows:
        held_out_counts = count_ngrams([text] if corpus is None else [], order)
        words = tokenize_words(text)
        log_score = 0.0
        match_counts = [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram, backoff_factor = words[max(0, end - order) : end], 1.0
            while len(ngram) > 1 and corpus_counts[ngram] == held_out_counts[ngram]:
                ngram, backoff_factor = ngram[1:], backoff_factor * 0.4
            ngram_count, context_count = (
                corpus_counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
            )
            smoothing = len(ngram) == 1
            log_score += math.log10(
                backoff_factor * (ngram_count + smoothing) / (context_count + smoothing)
            )
            match_counts[len(ngram) if ngram_count else 0] += 1
        yield doc_id, len(words), log_score, (
            10 ** (-log_score / len(words)) if words else None
        ), match_counts


def test_score_matches_manual_calculation(spark):
    corpus_df = documents(spark, [(1, "a b c"), (2, "A, b d")])
    expected_score = math.log10(3 / 7 * 2 / 2 * 1 / 2 * 0.4**2 * 1 / 7)
    scored_df = StupidBackoff().score(documents(spark, [(7, "a b c z")]), corpus_df)
    assert_rows_equal(
        scored_df, [(7, 4, expected_score, 10 ** (-expected_score / 4), [1, 1, 1, 1])]
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_edge_case_scores_match_reference_with_small_blocks_and_shards(spark, order):
    rows = [
        (n, generate_text(n, n, vocabulary=9)) for n in range(40)
    ] + make_edge_case_documents()
    model = StupidBackoff(order, block_bytes=300, shard_ngrams=20_000)
    assert_rows_equal(
        model.score(documents(spark, rows)), expected_scores(rows, order=order)
    )


def test_task_retries_do_not_change_scores(spark):
    rows = [(n, generate_text(n, 30, vocabulary=9)) for n in range(20)]
    assert_rows_equal(
        StupidBackoff().score(fail_first_task_attempt(documents(spark, rows))),
        expected_scores(rows),
    )


@pytest.mark.parametrize("corpus", [None, []])
@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone alone")]])
def test_handles_empty_training_counts(spark, rows, corpus):
    corpus_df = None if corpus is None else documents(spark, corpus)
    scored_df = StupidBackoff().score(documents(spark, rows), corpus_df)
    assert_rows_equal(scored_df, expected_scores(rows, corpus))


def test_query_scores_every_document(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_rows_equal(queries.backoff_scores(spark, small_dir), expected_scores(rows))
