"""Parse saved video API responses into search hits and comments.

Response bodies are parsed before deduplicating to the latest response, so only the required
fields are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from renown.functions.json_text import parse_nested_object
from renown.operators.groups import (
    get_latest_records,
    exclusive_prefix_sum,
    get_top_n_per_group,
    with_exclusive_prefix_sum,
)
from renown.operators.joins import lookup_join

SEARCH_RESPONSE_SCHEMA = "items array<struct<id struct<videoId string>>>"
PAGE_RESPONSE_SCHEMA = (
    "nextPageToken string, items array<struct<snippet struct<topLevelComment struct<"
    "snippet struct<publishedAt string, textOriginal string>>>>>"
)
COMMENTS_DISABLED = "commentsDisabled"

PAGE_KEY = ("video_id", "page_no")
FETCH_ORDER = ("fetched_at", "fetch_id")
COMMENT_LIST_SCHEMA = "array<struct<updated_at string, text string>>"
_PAGE_NO_BITS = 32


def get_latest_searches(responses: DataFrame) -> DataFrame:
    """Return the latest response per product and country, with its body parsed into ``video_ids``.

    ``video_ids`` is null if the body has no parseable ``items`` array.
    """
    body = parse_nested_object("body", SEARCH_RESPONSE_SCHEMA)
    parsed = responses.withColumn("video_ids", body["items"]["id"]["videoId"]).drop(
        "body"
    )
    return get_latest_records(
        parsed, ["product", "country"], ["fetched_at", "response_id"]
    )


def explode_search_hits(searches: DataFrame) -> DataFrame:
    """Explode searches into one row per video. Items without a video ID leave a gap in the ranks."""
    exploded_ids = posexplode("video_ids").alias("pos", "video_id")
    return (
        searches.select("product", "country", exploded_ids)
        .filter(col("video_id").isNotNull())
        .select("product", "country", (col("pos") + 1).alias("video_rank"), "video_id")
    )


def filter_fetches_by_hits(hits: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keep only fetches for videos in ``hits``, to avoid parsing unneeded response bodies."""
    return lookup_join(
        fetches, hits.select("video_id").distinct(), ["video_id"], "left_semi"
    )


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Replace each fetch's ``body`` with ``next_token``, ``comments`` and ``comment_count``.

    These are null if the request failed or the body has no parseable ``items`` array.
    """
    body = parse_nested_object("if(error IS NULL, body, NULL)", PAGE_RESPONSE_SCHEMA)
    return fetches.withColumn("body", body).select(
        *[name for name in fetches.columns if name != "body"],
        col("body.nextPageToken").alias("next_token"),
        col("body.items.snippet.topLevelComment.snippet")
        .cast(COMMENT_LIST_SCHEMA)
        .alias("comments"),
        array_size("body.items").alias("comment_count"),
    )


def current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest parsed fetch of each page. Count-only queries shuffle no comment text."""
    parsed_columns = ("next_token", "comments", "comment_count")
    return get_latest_records(
        parse_fetches(fetches), PAGE_KEY, FETCH_ORDER, optional=parsed_columns
    )


def explode_page_comments(pages: DataFrame) -> DataFrame:
    """Explode ``comments`` into rows with a 1-based ``item_pos``, ``updated_at`` and ``text``."""
    other_columns = [name for name in pages.columns if name != "comments"]
    # An inner explode would make Spark infer a non-empty filter that parses each body again.
    exploded = pages.select(
        *other_columns, posexplode_outer("comments").alias("pos", "comment")
    )
    item_pos = (col("pos") + 1).alias("item_pos")
    return exploded.filter("pos IS NOT NULL").select(
        *other_columns, item_pos, "comment.*"
    )


def apply_failure_rules(pages: DataFrame) -> DataFrame:
    """Add a ``kept`` flag and the video's ``outcome`` to each current page.

    A comments-disabled error excludes all pages of a video. Any other error excludes the failed
    page and all subsequent pages.
    """
    failures = (
        pages.filter(col("error").isNotNull())
        .groupBy("video_id")
        .agg(
            bool_or(col("error").contains(COMMENTS_DISABLED)).alias("disabled"),
            F.min("page_no").alias("first_failed"),
        )
    )
    disabled = col("disabled")
    first_failed = col("first_failed")
    outcome = (
        when(first_failed.isNull(), "ok")
        .when(disabled, "disabled")
        .otherwise("partial")
    )
    is_retained = first_failed.isNull() | (~disabled & (col("page_no") < first_failed))
    joined = lookup_join(pages, failures, ["video_id"], "left")
    return joined.select(
        *pages.columns, outcome.alias("outcome"), is_retained.alias("kept")
    )


def kept_pages(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return comment counts and ``extra_columns`` for non-empty pages passing the failure rules."""
    retained_pages = apply_failure_rules(pages).filter("kept AND comment_count > 0")
    return retained_pages.select(*PAGE_KEY, "fetch_id", "comment_count", *extra_columns)


def summarize_video_outcomes(pages: DataFrame) -> DataFrame:
    """Return each video's ``outcome`` and its page and comment counts after the failure rules."""
    retained_count = when(col("kept"), col("comment_count"))
    return (
        apply_failure_rules(pages)
        .groupBy("video_id", "outcome")
        .agg(
            count_if("kept").alias("pages_kept"),
            coalesce(F.sum(retained_count), lit(0)).alias("comments_kept"),
        )
    )


def limit_pages_to_comment_cap(pages: DataFrame, cap: int | None) -> DataFrame:
    """Limit retained pages to those with each video's first ``cap`` comments; ``None`` keeps all.

    ``comment_count`` is clamped to fit, and ``comments_before`` counts comments on earlier pages.
    """
    page_size = col("comment_count")
    if cap is None:
        return with_exclusive_prefix_sum(
            pages, ["video_id"], "page_no", page_size, "comments_before", _PAGE_NO_BITS
        )
    # Retained pages are non-empty, so the first `cap` comments are within the first `cap` pages.
    first_pages = get_top_n_per_group(
        pages, ["video_id"], ["page_no"], cap, "_place"
    ).drop("_place")
    with_offsets = first_pages.withColumn(
        "comments_before", exclusive_prefix_sum(page_size, ["video_id"], ["page_no"])
    )
    remaining = (cap - col("comments_before")).cast("int")
    return with_offsets.filter(remaining > 0).withColumn(
        "comment_count", least(page_size, remaining)
    )


def limit_comments_per_video(pages: DataFrame, cap: int | None = 20) -> DataFrame:
    """Return each video's first ``cap`` retained comments, with a 1-based ``comment_no``."""
    comment_no = (
        (col("comments_before") + col("item_pos")).cast("int").alias("comment_no")
    )
    first_pages = limit_pages_to_comment_cap(kept_pages(pages, "comments"), cap)
    truncated = first_pages.withColumn(
        "comments", F.slice("comments", 1, col("comment_count"))
    )
    return explode_page_comments(truncated).select(
        "video_id", comment_no, "page_no", "item_pos", "updated_at", "text"
    )
