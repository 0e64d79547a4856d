"""Tests for word cloud rules that require synthetic corpora."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from renown.operators.terms import find_collocations, term_counts, build_word_cloud
from renown.queries import dashboard, dashboard_sql
from renown.queries.inputs import load_stop_words
from tests.support import assert_matches_sql, assert_rows_equal


def corpus(spark, texts_by_product: dict[str, list[str]]):
    rows = [
        (product, text)
        for product, comments in texts_by_product.items()
        for text in comments
    ]
    return spark.createDataFrame(rows, "product string, text string")


def score_bigrams(comments: list[str]):
    """Yield each bigram, its count, log-likelihood ratio and whether it is rarer than expected."""
    word_counts = Counter(" ".join(comments).split())
    bigram_counts = Counter(
        bigram for text in comments for bigram in pairwise(text.split())
    )
    for (first, second), k in bigram_counts.items():
        a, b, n = word_counts[first], word_counts[second], word_counts.total()
        observed = [k, a - k, b - k, n - a - b + k]
        expected = [
            row_sum * col_sum / n for row_sum in (a, n - a) for col_sum in (b, n - b)
        ]
        if min(observed) >= 0:
            score = 2 * sum(
                o * math.log(o / e) for o, e in zip(observed, expected) if o
            )
            yield f"{first} {second}", k, score, k < expected[0]


def test_term_counts_handle_case_plurals_possessives_numbers_and_stop_words(
    spark, odd_dir
):
    texts = {
        "a": ["Phone phones phone's 12 the"],
        "b": ["phones glass 'glas' s " + "x'" * 9_000],
    }
    counts_df = term_counts(corpus(spark, texts), load_stop_words(spark, odd_dir)).drop(
        "stem"
    )
    expected_b = [
        ("b", term, 1) for term in ("phones", "glass", "glas'", "s", "x'" * 9_000)
    ]
    assert_rows_equal(counts_df, [("a", "phone", 3), *expected_b])


@pytest.mark.parametrize("threshold", [4.0, 12.0, 30.0])
def test_score_bound_pruning_preserves_all_collocations(spark, odd_dir, threshold):
    rng, texts = Random(2), {}
    for product in map(str, range(400)):
        words = [f"w{i}" for i in range(rng.choice([2, 3, 6, 40]))]
        texts[product] = [
            text
            for _ in range(rng.randint(1, 12))
            for text in [" ".join(rng.choices(words, k=rng.choice([1, 1, 2, 9])))]
            * rng.choice([1, 1, 2, 12, 60])
        ]
    expected = [
        (product, *bigram_stats)
        for product, comments in texts.items()
        for bigram_stats in score_bigrams(comments)
        if bigram_stats[2] > threshold
    ]
    assert {below_expected for *_, below_expected in expected} == {False, True}
    collocations_df = find_collocations(
        corpus(spark, texts), load_stop_words(spark, odd_dir), threshold
    )
    assert_rows_equal(collocations_df, [row[:-1] for row in expected])


@pytest.mark.parametrize(
    ("limit", "value"),
    [
        ("WHOLE_PRODUCT_BYTES", 0),
        ("WHOLE_PRODUCT_BYTES", 2_000),
        ("MAX_INLINE_STOPS", 0),
    ],
)
def test_distributed_term_counting_matches_sql(
    spark, tables_dir, monkeypatch, limit, value
):
    monkeypatch.setattr(f"renown.operators.terms.{limit}", value)
    collocations_df = dashboard.term_collocations(spark, tables_dir)
    assert_matches_sql(collocations_df, tables_dir, dashboard_sql.TERM_COLLOCATIONS)
    assert_matches_sql(
        dashboard.top_terms(spark, tables_dir), tables_dir, dashboard_sql.TOP_TERMS
    )


@pytest.mark.parametrize("texts", [[], [None], ["", "12 !"], ["the the"]])
def test_product_without_content_words_has_no_terms(spark, odd_dir, texts):
    comments_df = corpus(spark, {"a": texts})
    stop_words = load_stop_words(spark, odd_dir)
    assert_rows_equal(find_collocations(comments_df, stop_words), [])
    assert_rows_equal(build_word_cloud(comments_df, stop_words), [])


def test_word_cloud_breaks_ties_by_code_point_and_keeps_null_product(spark, odd_dir):
    texts = {"a": ["\U00020000 \uff41 \xe9 zs"], None: ["lamps lamp", "s"]}
    cloud_df = build_word_cloud(
        corpus(spark, texts), load_stop_words(spark, odd_dir), size=3
    )
    tied_rows = [
        ("a", term, rank, 1, 1.0)
        for rank, term in enumerate(["zs", "\xe9", "\uff41"], 1)
    ]
    assert_rows_equal(
        cloud_df, [*tied_rows, (None, "lamp", 1, 2, 1.0), (None, "s", 2, 1, 0.5)]
    )


@pytest.mark.parametrize("rare", [0, 40, 256, 1_000])
def test_partitioned_product_preserves_all_collocations(
    spark, odd_dir, monkeypatch, rare
):
    monkeypatch.setattr("renown.operators.terms.WHOLE_PRODUCT_BYTES", 0)
    monkeypatch.setattr("renown.operators.terms.RARE_FREQUENCY", rare)
    rng = Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = {
        product: [
            text
            for _ in range(size)
            for text in [" ".join(rng.choices(words, weights, k=rng.choice([1, 2, 9])))]
            * rng.choice([1, 1, 1, 2, 12])
        ]
        for product, size in (("a", 5), ("b", 100), ("c", 1_000))
    }
    expected = [
        (product, *bigram_stats)
        for product, comments in texts.items()
        for bigram_stats in score_bigrams(comments)
        if bigram_stats[2] > 8
    ]
    assert {below_expected for *_, below_expected in expected} == {False, True}
    collocations_df = find_collocations(
        corpus(spark, texts), load_stop_words(spark, odd_dir), threshold=8
    )
    assert_rows_equal(collocations_df, [row[:-1] for row in expected])


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["", "12 !", "the the"], []),
        (["red lamps", "blue"] * 40 + ["reds lamp"], [("red lamp", 41), ("blue", 40)]),
    ],
)
def test_handles_partitions_without_words_or_singulars(
    spark, odd_dir, monkeypatch, texts, expected
):
    monkeypatch.setattr("renown.operators.terms.WHOLE_PRODUCT_BYTES", 0)
    cloud_df = build_word_cloud(
        corpus(spark, {"a": texts}), load_stop_words(spark, odd_dir)
    )
    assert_rows_equal(cloud_df.select("term", "frequency"), expected)
