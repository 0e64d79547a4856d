"""Prepare labelled reviews for training a sentiment model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    when,
    xxhash64,
)

from renown.functions.sentiment import polarity_to_label
from renown.functions.tensors import pad_token_ids
from renown.functions.text import has_text
from renown.models.tokenizer import Tokenizer
from renown.operators.groups import exclusive_prefix_sum
from renown.sources.scratch import materialize

HOLDOUT_MODULUS = 5
BATCH_SIZE = 32
_SHUFFLE_BLOCK_BITS = 18


def unusable_reason() -> Column:
    """Return the reason a review is excluded from training, or null if it is valid."""
    has_label = col("polarity").isin(1, 2).eqNullSafe(True)
    return when(~has_label, "unknown polarity").when(
        ~has_text(col("reviews")), "no text"
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a known polarity and non-blank text."""
    return reviews.filter(unusable_reason().isNull())


def build_labelled_examples(reviews: DataFrame) -> DataFrame:
    """Convert valid reviews to ``text`` and ``label``, marking 20% as ``held_out`` for testing."""
    return filter_valid_reviews(reviews).select(
        "review_id",
        polarity_to_label(col("polarity")).alias("label"),
        (col("review_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        col("reviews").alias("text"),
    )


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Add a unique ``review_id`` that assigns duplicate texts to the same train/test split."""
    hash_bucket = pmod(xxhash64("reviews"), lit(HOLDOUT_MODULUS))
    review_id = monotonically_increasing_id() * HOLDOUT_MODULUS + hash_bucket
    return reviews.select(review_id.alias("review_id"), "*")


def unusable_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews excluded from training, with the ``reason``."""
    return reviews.withColumn("reason", unusable_reason()).filter(
        col("reason").isNotNull()
    )


def count_reviews_by_label(reviews: DataFrame) -> DataFrame:
    """Count reviews per label, excluding those with a null polarity."""
    return (
        reviews.filter(col("polarity").isNotNull())
        .groupBy(polarity_to_label(col("polarity")).alias("label"))
        .agg(count("*").alias("review_count"))
    )


def preview_slices(
    df: DataFrame, sort_key: str, slices: Mapping[str, range]
) -> DataFrame:
    """Return the rows in each named slice, by 0-based position along the unique ``sort_key``.

    The upper bound is computed from the key column alone, so only preview rows are read in full.
    """
    row_limit = max(positions.stop for positions in slices.values())
    max_key = (
        df.select(sort_key)
        .orderBy(sort_key)
        .limit(row_limit)
        .agg(F.max(sort_key))
        .first()[0]
    )
    first_rows = df.filter(col(sort_key) <= max_key).orderBy(sort_key).limit(row_limit)
    position = (row_number().over(Window.orderBy(sort_key)) - 1).cast("bigint")
    slice_names = [
        when(col("row_pos").between(positions.start, positions.stop - 1), name)
        for name, positions in slices.items()
    ]
    return first_rows.select(position.alias("row_pos"), "*").select(
        explode(array_compact(array(*slice_names))).alias("slice_name"), "*"
    )


def pad_to_longest(examples: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each example into ``input_ids``, padded to the longest sequence in the dataset."""
    tokenized = examples.select(
        "review_id", "label", tokenizer.token_ids(col("text")).alias("ids")
    )
    encoded = materialize(tokenized.withColumn("token_count", size("ids")), "token-ids")
    max_length = encoded.agg(F.max("token_count")).first()[0] or 0
    return encoded.withColumn("input_ids", pad_token_ids(col("ids"), max_length)).drop(
        "ids"
    )


def assign_shuffled_batches(
    examples: DataFrame, seed: int = 0, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` in a shuffled order determined only by the seed and the IDs.

    Rows are ordered by a seeded hash, whose high bits split them into evenly sized blocks. Blocks
    are numbered in parallel; only their sizes, a bounded row count, are summed in one partition.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), "review_id")
    hashed = examples.withColumns(
        {"draw": row_hash, "block": shiftright(row_hash, 64 - _SHUFFLE_BLOCK_BITS)}
    )
    offsets = (
        hashed.groupBy("block")
        .count()
        .select(
            "block", exclusive_prefix_sum(col("count"), [], ["block"]).alias("offset")
        )
    )
    position = col("offset") + exclusive_prefix_sum(
        lit(1), ["block"], ["draw", "review_id"]
    )
    return (
        hashed.join(offsets, "block")
        .withColumn("position", position)
        .select(
            *examples.columns,
            expr(f"position div {batch_size:d}").alias("batch_no"),
            (col("position") % batch_size).cast("int").alias("slot"),
        )
    )
