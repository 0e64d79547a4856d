"""Test nearest neighbour search against brute-force inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from renown.llm import queries
from renown.llm.neighbours import (
    QueryAwareLSHIndex,
    BruteForceIndex,
    find_nearest_neighbours,
    recall,
)
from tests.llm.corpus import make_df
from tests.support import assert_rows_equal, read_table_rows


def embeddings(spark, rows):
    return make_df(spark, "vec_id bigint, embedding array<double>", rows)


def exact_neighbours(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in ids[ids % 20 == 0].tolist():
        scored = sorted(zip(-matrix @ vectors[query_id], ids.tolist()))
        candidates = [
            (vec_id, -float(score)) for score, vec_id in scored if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, *match) for rank, match in enumerate(candidates[:k], 1)
        ]
    return neighbours


def test_query_meets_recall_target_with_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    exact = exact_neighbours(vectors, 20)
    actual = sorted(queries.embedding_neighbours(spark, sample_dir).collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in exact)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_sharded_search_meets_recall_target_on_unnormalized_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((3_000, 24)) * rng.lognormal(3, 0.5, (3_000, 1))
    df = embeddings(spark, enumerate(matrix.tolist()))
    search_args = df, df.filter("vec_id % 20 = 0"), 10
    shard_options = {"shard_vectors": 1_000, "block_queries": 80}
    exact_df = find_nearest_neighbours(*search_args, BruteForceIndex, **shard_options)
    assert_rows_equal(exact_df, exact_neighbours(dict(enumerate(matrix.tolist())), 10))
    assert (
        recall(find_nearest_neighbours(*search_args, **shard_options), exact_df) >= 0.9
    )
    assert recall(exact_df.filter("rank <= 5"), exact_df) == 0.5


def test_lsh_scores_only_candidates_with_high_collision_counts():
    class CountingIndex(QueryAwareLSHIndex):
        verified = 0

        def _scores(self, rows, query):
            self.verified += len(rows)
            return super()._scores(rows, query)

    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((100, 32)).repeat(50, 0) + rng.normal(
        0, 0.3, (5_000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CountingIndex(np.arange(5_000), matrix)
    assert (
        set(index.search(matrix[0], 0, 20)[0]) <= set(range(1, 50))
        and index.verified < 250
    )


def test_identical_vectors_are_ranked_by_id(spark):
    df = embeddings(spark, [(n, [0.1, -0.7, 0.3]) for n in range(900)])
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id = 1"), 3, shard_vectors=200
    )
    assert_rows_equal(neighbours_df.drop("score"), [(1, 1, 0), (1, 2, 2), (1, 3, 3)])


def test_handles_edge_case_rows_and_empty_inputs(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (2, [-3, 1]),
        (2, [-3, 1]),
        (2, [-4, 0]),
        (3, [1, 1, 1]),
        (None, [1, 1]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert_rows_equal(
        find_nearest_neighbours(df, df, 5), [(1, 1, 2, -3.0), (2, 1, 1, -3.0)]
    )
    assert find_nearest_neighbours(df, embeddings(spark, []), 5).isEmpty()
    assert find_nearest_neighbours(embeddings(spark, []), df, 5).isEmpty()
