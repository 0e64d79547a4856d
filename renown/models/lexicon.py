"""Lexicon-based sentiment scoring: a text is positive if its word weights sum to more than 0."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    explode_outer,
    from_json,
    lit,
    pmod,
    posexplode_outer,
    sha2,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType

from renown.functions.compute_once import with_computed_columns
from renown.functions.text import has_text, words
from renown.operators.joins import lookup_join

MAX_INLINE_WEIGHTS = 100_000


class LexiconScorer:
    """Scores texts using a table of ``token`` and integer or floating-point ``weight``.

    Up to ``max_inline`` non-zero weights are inlined in the query plan, making scoring a
    projection with no shuffle. A larger table is joined instead. Both strategies support streaming.
    """

    def __init__(
        self, weights: DataFrame, max_inline: int = MAX_INLINE_WEIGHTS
    ) -> None:
        is_integral = isinstance(weights.schema["weight"].dataType, IntegralType)
        self._score_type = "bigint" if is_integral else "double"
        self._weights = weights.filter(col("weight") != 0).select(
            "token", col("weight").cast(self._score_type)
        )
        entries = self._weights.withColumn("hash", F.hash("token")).take(max_inline + 1)
        self._table = self._hash_table(entries) if len(entries) <= max_inline else None

    def score(self, df: DataFrame) -> DataFrame:
        """Set ``score`` and ``sentiment`` from ``text``; both are null for a null or blank text."""
        df = df.drop("score")
        if self._table is None:
            scored = (
                self._streamed_sums(df) if df.isStreaming else self._joined_sums(df)
            )
        else:
            text = col("text")
            scored = with_computed_columns(
                df, score=when(has_text(text), self._inline_sum(text))
            )
        return scored.withColumn("sentiment", (col("score") > 0).cast("int"))

    def _hash_table(self, entries: list[Row]) -> Column:
        """Build a hash table as an array of buckets, since Spark map lookups are linear scans.

        Each bucket's weights start with a 0, the default for words that are not in the bucket.
        """
        weights = Counter()
        for token, weight, token_hash in entries:
            weights[token, token_hash] += weight
        buckets = [{"tokens": [], "weights": [0]} for _ in range(len(weights) + 1)]
        for (token, token_hash), weight in weights.items():
            bucket = buckets[token_hash % len(buckets)]
            bucket["tokens"].append(token)
            bucket["weights"].append(weight)
        bucket_type = f"struct<tokens array<string>, weights array<{self._score_type}>>"
        return from_json(lit(json.dumps(buckets)), f"array<{bucket_type}>")

    def _inline_sum(self, text: Column) -> Column:
        def add_weight(total: Column, word: Column) -> Column:
            bucket = self._table[pmod(F.hash(word), size(self._table))]
            return total + bucket["weights"][array_position(bucket["tokens"], word)]

        return aggregate(words(text), lit(0).cast(self._score_type), add_weight)

    def _joined_sums(self, df: DataFrame) -> DataFrame:
        """Score each distinct text once, then join the scores back on the text digest."""
        text = col("text")
        keyed = df.withColumn("_digest", _digest(text))
        tokens = (
            keyed.select("_digest", "text")
            .distinct()
            .select("_digest", explode_outer(words(text)).alias("token"))
        )
        sums = (
            lookup_join(tokens, self._weights, ["token"], "left")
            .groupBy("_digest")
            .agg(coalesce(F.sum("weight"), lit(0)).alias("score"))
        )
        return lookup_join(keyed, sums, ["_digest"], "left").select(
            *df.columns, "score"
        )

    def _streamed_sums(self, df: DataFrame) -> DataFrame:
        """Join a stream's tokens to the weights and sum them per text within each micro-batch.

        A streaming aggregation would keep state and delay output. Instead, each row is attached to
        its first token and tokens are repartitioned by text digest, so one task receives all tokens
        of a text and buffers only its own partition of the micro-batch.
        """
        text = col("text")
        pos = coalesce("_place", lit(0))
        keyed = df.select(_digest(text).alias("digest"), struct("*").alias("row"), text)
        tokens = keyed.select(
            "*", posexplode_outer(words(text)).alias("_place", "token")
        ).select(
            "digest",
            "token",
            pos.alias("place"),
            when(pos == 0, col("row")).alias("row"),
        )
        weighted = lookup_join(tokens, self._weights, ["token"], "left").drop("token")
        repartitioned = weighted.dropna(
            how="all", subset=["row", "weight"]
        ).repartition("digest")
        result = repartitioned.select("row", col("weight").alias("score"))
        return repartitioned.mapInArrow(_sum_per_text, result.schema).select(
            "row.*", "score"
        )


def _digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, or null for a null or blank text."""
    return when(has_text(text), unhex(sha2(text, 256)))


def _sum_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    tokens = pa.Table.from_batches(batches)
    deduplicated = (
        tokens.group_by(["digest", "place", "weight"]).aggregate([]).sort_by("place")
    )
    sum_agg = ("weight", "sum", pc.ScalarAggregateOptions(min_count=0))
    sums = deduplicated.group_by("digest", use_threads=False).aggregate([sum_agg])
    rows = tokens.filter(tokens["row"].is_valid())
    scores = sums["weight_sum"].take(
        pc.index_in(rows["digest"], sums["digest"], skip_nulls=True)
    )
    yield from pa.table({"row": rows["row"], "score": scores}).to_batches()
