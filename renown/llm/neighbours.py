"""Approximate nearest neighbour search by inner product, using query-aware LSH collision counting.

See Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor
search", 2015. Vectors are hash-partitioned by id into shards, and queries into blocks, which avoids
skew even with many identical vectors. Each (shard, block) pair runs as one task that indexes the
shard and emits only the top-k vectors per query. No training is required.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from renown.operators.groups import get_top_n_per_group
from renown.sources.scratch import materialize

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 2_048


class BruteForceIndex:
    """Exact index that scores every vector in a shard. Serves as the baseline for recall."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding ``query_id``."""
        rows = np.flatnonzero(self._ids != query_id)
        return _top_k(self._ids[rows], self._scores(rows, query), k)

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum rounds identical vectors the same way at any row position.
        return np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)


class QueryAwareLSHIndex(BruteForceIndex):
    """LSH index with one sorted array per random projection, searched in query-centred windows.

    The windows grow with the search radius instead of rehashing with wider buckets (virtual
    rehashing). Vectors that reach the collision threshold are scored exactly. The search stops
    once the radius covers the k-th best result. ``miss_rate`` bounds the probability of missing a
    vector at exactly that distance; closer vectors are missed far less often.
    """

    # Window half-width as a multiple of the radius. This value best separates similar distances.
    HALF_WINDOW = 1.4
    FIRST_RADIUS, GROWTH = 0.25, 2.0

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_projections: int = 64,
        miss_rate: float = 0.2,
    ):
        super().__init__(ids, vectors)
        self._points = _project_to_unit_sphere(vectors)
        self._directions = _directions(num_projections, self._points.shape[1])
        projections = self._directions @ self._points.T
        order = np.argsort(projections, axis=1)
        # Offset the arrays into disjoint ranges so that one searchsorted call finds all windows.
        self._reach = 2 * np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = 3 * self._reach * np.arange(num_projections)
        self._positions = (
            np.take_along_axis(projections, order, 1) + self._shifts[:, None]
        ).ravel()
        self._rows = order.ravel().astype(np.min_scalar_type(len(ids)))
        hit_prob = 2 * NormalDist().cdf(self.HALF_WINDOW) - 1
        collision_dist = NormalDist(
            num_projections * hit_prob,
            math.sqrt(num_projections * hit_prob * (1 - hit_prob)),
        )
        self._threshold = min(round(collision_dist.inv_cdf(miss_rate)), num_projections)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the approximate top ``k``, excluding ``query_id``."""
        query_point = _project_to_unit_sphere(query[None])[0]
        centres = self._directions @ query_point + self._shifts
        prev_starts = prev_ends = self._positions.searchsorted(centres).tolist()
        collisions = np.zeros(len(self._ids), np.int64)
        is_unscored = self._ids != query_id
        rows, scores = np.empty(0, np.int64), np.empty(0)
        radius = self.FIRST_RADIUS
        while True:
            half_width = min(self.HALF_WINDOW * radius, self._reach)
            starts, ends = self._positions.searchsorted(
                [centres - half_width, centres + half_width]
            ).tolist()
            new_rows = [
                self._rows[a:b] for a, b in zip(starts + prev_ends, prev_starts + ends)
            ]
            collisions += np.bincount(
                np.concatenate(new_rows), minlength=len(collisions)
            )
            prev_starts, prev_ends = starts, ends

            # Always score the vectors with the most collisions, to bound how far the radius must grow.
            min_candidates = min(2 * k, len(collisions))
            threshold = min(
                self._threshold,
                np.partition(collisions, -min_candidates)[-min_candidates],
            )
            candidate_rows = np.flatnonzero(is_unscored & (collisions >= threshold))
            is_unscored[candidate_rows] = False
            scores = np.concatenate([scores, self._scores(candidate_rows, query)])
            rows, scores = _top_k(np.concatenate([rows, candidate_rows]), scores, k)
            kth_distance = (
                np.linalg.norm(self._points[rows[-1]] - query_point)
                if len(rows) == k
                else math.inf
            )
            if kth_distance <= radius or half_width == self._reach:
                return self._ids[rows], scores
            radius = min(self.GROWTH * radius, kth_distance)


def _top_k(
    keys: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` keys and their scores, breaking ties by smallest key."""
    if len(scores) > k:
        is_candidate = ~(scores < np.partition(scores, -k)[-k])
        keys = keys[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((keys, -scores))[:k]
    return keys[order], scores[order]


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by the maximum norm and append a dimension that gives each unit norm.

    This reduces maximum inner product search to nearest neighbour search (Neyshabur and Srebro,
    2015).
    """
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    return np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / math.sqrt(
        sq_norms.max()
    )


def _directions(count: int, dimensions: int) -> np.ndarray:
    """Sample Gaussian directions in orthogonal batches to reduce collision count variance."""
    rng = np.random.default_rng(0)
    batch_size = min(count, dimensions)
    samples = rng.standard_normal(
        (math.ceil(count / batch_size), dimensions, batch_size)
    )
    unit_vectors = np.concatenate([np.linalg.qr(matrix).Q.T for matrix in samples])[
        :count
    ]
    return unit_vectors * np.sqrt(rng.chisquare(dimensions, (count, 1)))


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    index: Callable[[np.ndarray, np.ndarray], BruteForceIndex] = QueryAwareLSHIndex,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` found per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision inner product, with ties broken by smallest id. A query never matches its own
    id, is compared only with vectors of the same dimension, and returns all of them if there are
    ``k`` or fewer.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. Rows are deduplicated by id, keeping the maximum embedding. If either
    input is empty, so is the result. Each task holds about ``shard_vectors`` plus
    ``block_queries`` vectors.
    """
    vectors_df, queries_df = (
        materialize(_filter_valid_embeddings(df), "vectors")
        for df in (vectors_df, queries_df)
    )
    num_shards = max(1, math.ceil(vectors_df.count() / shard_vectors))
    num_blocks = max(1, math.ceil(queries_df.count() / block_queries))

    def replicate_to_cells(
        df: DataFrame, num_buckets: int, get_cells: Callable[[Column], Column]
    ) -> DataFrame:
        cell = explode(get_cells(pmod(F.hash("vec_id"), lit(num_buckets)))).alias(
            "cell"
        )
        return df.select("*", size("embedding").alias("dimensions"), cell)

    shards_df = replicate_to_cells(
        vectors_df,
        num_shards,
        lambda i: sequence(i * num_blocks, (i + 1) * num_blocks - 1),
    )
    last_cell = lit(num_shards * num_blocks - 1)
    blocks_df = replicate_to_cells(
        queries_df, num_blocks, lambda i: sequence(i, last_cell, lit(num_blocks))
    )
    grid_df = shards_df.withColumn("asks", lit(False)).union(
        blocks_df.withColumn("asks", lit(True))
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(cell.sort_by("vec_id"), index, k)

    candidates_df = (
        grid_df.repartitionById(num_shards * num_blocks, "cell")
        .groupBy("cell", "dimensions")
        .applyInArrow(search_cell, "query_id bigint, vec_id bigint, score double")
    )
    ranked_df = get_top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1.0 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    return valid_df.groupBy(vec_id).agg(F.max("embedding").alias("embedding"))


def _search_cell(cell: pa.Table, index: Callable, k: int) -> pa.Table:
    """Run a grid cell's queries against its vectors. Rows must be sorted by id for tie-breaking."""
    ids = cell["vec_id"].to_numpy()
    is_query = cell["asks"].to_numpy()
    flat_values = cell["embedding"].combine_chunks().flatten().cast(pa.float64())
    embeddings = flat_values.to_numpy().reshape(len(ids), -1)
    results = [(ids[:0], ids[:0], np.empty(0))]
    if is_query.any() and not is_query.all():
        shard_index = index(ids[~is_query], embeddings[~is_query])
        for query_id, query in zip(ids[is_query], embeddings[is_query]):
            vec_ids, scores = shard_index.search(query, query_id, k)
            results.append((np.full(len(vec_ids), query_id), vec_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
