"""Traverse pagination tokens to distinguish complete downloads from those that must be resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from renown.operators.graphs import follow_pointers
from renown.operators.groups import ROW_BLOCK_BITS
from renown.operators.joins import lookup_join
from renown.operators.responses import PAGE_KEY
from renown.sources.scratch import materialize

FIRST_PAGE = 1


def summarize_page_chains(pages: DataFrame) -> DataFrame:
    """Follow each video's token chain from its first page and return the outcome and read counts.

    ``outcome`` is ``complete`` (no next token), ``broken`` (the page was not saved), ``loop``,
    ``error`` or ``unreadable``. ``resume_token`` is the next-page token of the last page read.
    """
    is_unreadable = col("comment_count").isNull()
    failure = when(col("error").isNotNull(), "error").when(is_unreadable, "unreadable")
    page_metadata = pages.select(
        *PAGE_KEY, "page_token", "next_token", "comment_count", failure.alias("failure")
    )
    page_metadata = materialize(page_metadata, "outline")
    segments = materialize(
        _compress_linear_paths(_link_pages(page_metadata)), "stretches"
    )
    path = follow_pointers(
        segments.filter(col("node") == FIRST_PAGE),
        segments.filter(col("target").isNotNull()).select("video_id", "node", "target"),
        ["video_id"],
    )
    chain_stats = (
        segments.join(path, ["video_id", "node"])
        .groupBy("video_id")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("comment_count").alias("comment_count"),
            max_by(struct("ending", "next_token"), "hops").alias("last"),
        )
    )
    first_page_failure = F.max(when(col("page_no") == FIRST_PAGE, col("failure")))
    videos = page_metadata.groupBy("video_id").agg(
        first_page_failure.alias("first_failure")
    )
    return videos.join(chain_stats, "video_id", "left").select(
        "video_id",
        coalesce("last.ending", "first_failure", lit("broken")).alias("outcome"),
        coalesce("pages", lit(0)).alias("pages_read"),
        coalesce("comment_count", lit(0)).alias("comments_read"),
        col("last.next_token").alias("resume_token"),
    )


def _link_pages(page_metadata: DataFrame) -> DataFrame:
    """Link each readable page to the readable page its next token points to, as ``target``.

    ``ending`` is the chain's outcome if it terminates at this page. A chain terminates at a page
    with a target only if that target has already been visited.
    """
    pages_by_token = (
        page_metadata.filter(col("page_token").isNotNull())
        .groupBy("video_id", col("page_token").alias("next_token"))
        .agg(F.min(struct("page_no", "failure")).alias("answer"))
    )
    outcome = (
        when(col("next_token").isNull(), "complete")
        .when(col("answer").isNull(), "broken")
        .otherwise(coalesce("answer.failure", lit("loop")))
    )
    target = when(col("answer.failure").isNull(), col("answer.page_no"))
    readable_pages = page_metadata.filter(col("failure").isNull())
    return lookup_join(
        readable_pages, pages_by_token, ["video_id", "next_token"], "left"
    ).select(
        *PAGE_KEY,
        "comment_count",
        "next_token",
        target.alias("target"),
        outcome.alias("ending"),
    )


def _compress_linear_paths(linked_pages: DataFrame) -> DataFrame:
    """Merge each segment of consecutively linked pages into a ``node`` keyed by its first page.

    A segment can be entered only at its first page and stays within one block of page numbers.
    A typical download collapses to a single node, so traversal needs few or no iterations.
    """
    page_no = col("page_no").cast("bigint")
    block = shiftright("page_no", ROW_BLOCK_BITS)
    jump_targets = (
        linked_pages.filter(col("target") != page_no + 1)
        .select(
            "video_id", col("target").alias("page_no"), lit(True).alias("jumped_to")
        )
        .distinct()
    )
    block_window = Window.partitionBy("video_id", "block").orderBy("page_no")
    continues_segment = (
        lag("target").over(block_window).eqNullSafe(page_no)
        & col("jumped_to").isNull()
        & (page_no != FIRST_PAGE)
    )
    return (
        linked_pages.join(jump_targets, list(PAGE_KEY), "left")
        .withColumn("block", block)
        .withColumn("start", when(~continues_segment, col("page_no")))
        .withColumn("node", F.max("start").over(block_window))
        .groupBy("video_id", "block", "node")
        .agg(
            count("*").alias("pages"),
            F.sum("comment_count").alias("comment_count"),
            max_by(struct("target", "ending", "next_token"), "page_no").alias("last"),
        )
        .select("video_id", "node", "pages", "comment_count", "last.*")
    )
