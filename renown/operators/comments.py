"""Filter, combine and export comment rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from renown.operators.groups import get_range_bit_length, with_exclusive_prefix_sum


def build_comment_filter(
    country: str | None = None, sentiment: int | None = None
) -> Column:
    """Build a predicate on country and sentiment; ``None`` matches any value."""
    condition = lit(True)
    if country is not None:
        condition &= col("country") == country
    if sentiment is not None:
        condition &= col("sentiment") == sentiment
    return condition


def apply_filters(comments: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Apply named filters in a single scan, returning one row per filter and matching comment."""
    matched_names = array_compact(
        array(*[when(condition, name) for name, condition in filters.items()])
    )
    matched_comments = comments.filter(
        reduce(lambda left, right: left | right, filters.values())
    )
    return matched_comments.select(explode(matched_names).alias("filter_name"), "*")


def union_comments(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates. ``origin`` holds the batch name."""
    tagged_batches = [
        df.select(lit(origin).alias("origin"), "*") for origin, df in batches.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_batches,
    )


def build_corpus_chunks(comments: DataFrame, texts_per_chunk: int = 100) -> DataFrame:
    """Concatenate each product's texts in ``seq`` order, space-separated, into bounded chunks."""
    texts = comments.filter(col("text").isNotNull()).select("product", "seq", "text")
    numbered_texts = with_exclusive_prefix_sum(
        texts,
        ["product"],
        "seq",
        lit(1),
        "text_no",
        get_range_bit_length(comments, "seq"),
    )
    chunk_index = expr(f"text_no div {texts_per_chunk:d}").alias("piece_no")
    sorted_texts = sort_array(collect_list(struct("text_no", "text")))
    return numbered_texts.groupBy("product", chunk_index).agg(
        count("*").cast("int").alias("text_count"),
        array_join(sorted_texts["text"], " ").alias("corpus"),
    )


def get_product_file_stats(comments: DataFrame, file_col: Column) -> DataFrame:
    """Count rows and data files per product. ``file_col`` identifies each row's source file."""
    rows_per_file = comments.groupBy("product", file_col).count()
    return rows_per_file.groupBy("product").agg(
        F.sum("count").alias("row_count"), count("*").alias("file_count")
    )
