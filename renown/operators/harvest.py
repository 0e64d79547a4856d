"""Collect each product's comments from search hits and comment pages, subject to quotas.

Collection order is ``country_ord``, ``video_rank``, ``page_no``, ``item_pos``. Quotas and
sequence numbers are computed on one row per search hit, which bounds a product's rows to one
search response per country. Comments are joined last and are never sorted by product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from renown.operators.groups import exclusive_prefix_sum
from renown.operators.joins import fan_out_join, lookup_join
from renown.operators.records import DEFAULT_COMMENT_LIMIT
from renown.operators.responses import (
    COMMENTS_DISABLED,
    PAGE_KEY,
    apply_failure_rules,
    filter_fetches_by_hits,
    limit_pages_to_comment_cap,
    kept_pages,
    explode_page_comments,
    parse_fetches,
    explode_search_hits,
)
from renown.sources.scratch import materialize

MAX_BROADCAST_PAGES = 1_000_000

_SEARCH_KEY = ("product", "country")
_HIT_KEY = (*_SEARCH_KEY, "video_rank")


@dataclass(frozen=True)
class Quotas:
    """Limits on the videos and comments collected. ``None`` disables a quota.

    The country quota is a soft limit: whole videos are added until it is reached or exceeded.
    """

    videos_per_country: int | None = 5
    comments_per_video: int | None = 20
    comments_per_country: int | None = 20


DEFAULT_QUOTAS = Quotas()
NO_QUOTAS = Quotas(None, None, None)


def _is_below_quota(count: Column, quota: int | None) -> Column:
    return lit(True) if quota is None else count < quota


def _cap_at_quota(count: Column, quota: int | None) -> Column:
    return count if quota is None else least(count, lit(quota))


def _is_within_video_limit(quotas: Quotas) -> Column:
    return _is_below_quota(col("video_rank") - 1, quotas.videos_per_country)


def _with_country_order(df: DataFrame, countries: DataFrame) -> DataFrame:
    return lookup_join(df, countries.select("country", "country_ord"), ["country"])


def get_known_country_hits(searches: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the search hits for known countries, with their ``country_ord``."""
    return _with_country_order(explode_search_hits(searches), countries)


def _with_available_count(hits: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Add ``available``, the video's total comment count across ``valid_pages``."""
    comment_counts = valid_pages.groupBy("video_id").agg(
        F.sum("comment_count").alias("available")
    )
    return lookup_join(hits, comment_counts, ["video_id"], "left").fillna(
        0, ["available"]
    )


def _with_quota_decisions(
    hits: DataFrame, valid_pages: DataFrame, quotas: Quotas
) -> DataFrame:
    capped_count = _cap_at_quota(col("available"), quotas.comments_per_video)
    offered = col("offered")
    # Selected videos form a prefix of the ranking, so the sum over all preceding hits is enough.
    is_selected = _is_below_quota(
        exclusive_prefix_sum(offered, _SEARCH_KEY, ["video_rank"]),
        quotas.comments_per_country,
    )
    collected_before = exclusive_prefix_sum(
        when(col("taken"), offered), _SEARCH_KEY, ["video_rank"]
    )
    # Repartition by product once so that these and downstream windows share one shuffle.
    return (
        _with_available_count(hits, valid_pages)
        .repartition("product")
        .withColumn(
            "offered", when(_is_within_video_limit(quotas), capped_count).otherwise(0)
        )
        .withColumn("taken", is_selected)
        .withColumn("held_before", collected_before)
    )


def compute_quota_decisions(
    hits: DataFrame, pages: DataFrame, quotas: Quotas = DEFAULT_QUOTAS
) -> DataFrame:
    """Return the quota decision for each hit within the video limit.

    ``offered`` is the hit's capped comment count, ``held_before`` is the count already collected
    for its search, and ``taken`` indicates whether the hit is selected.
    """
    decisions = _with_quota_decisions(
        hits.filter(_is_within_video_limit(quotas)), kept_pages(pages), quotas
    )
    return decisions.select(*_HIT_KEY, "video_id", "offered", "held_before", "taken")


def tag_comments(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each hit to the comments on its valid pages. A video's comments repeat once per hit."""
    valid_pages = (
        apply_failure_rules(pages)
        .filter("kept")
        .select("video_id", "page_no", "comments")
    )
    hit_pages = fan_out_join(hits, valid_pages, "video_id", _HIT_KEY, ["page_no"])
    return explode_page_comments(hit_pages.select(*_HIT_KEY, *valid_pages.columns))


def _select_hits_within_quotas(
    hits: DataFrame, valid_pages: DataFrame, quotas: Quotas
) -> DataFrame:
    """Return the hits selected under the quotas, each with the ``seq`` of its first comment."""
    first_seq = exclusive_prefix_sum(
        col("offered"), ["product"], ["country_ord", "video_rank"]
    )
    selected_hits = (
        _with_quota_decisions(
            hits.filter(_is_within_video_limit(quotas)), valid_pages, quotas
        )
        .filter(col("taken") & (col("offered") > 0))
        .select(*_HIT_KEY, "video_id", first_seq.alias("seq"))
    )
    return materialize(selected_hits, "taken")


def _assign_page_offsets(
    selected_hits: DataFrame, selected_pages: DataFrame
) -> DataFrame:
    """Return one row per selected hit and page, with the ``seq`` of the page's first comment."""
    hit_pages = fan_out_join(
        selected_hits, selected_pages, "video_id", _HIT_KEY, ["page_no"]
    )
    return hit_pages.withColumn("seq", col("seq") + col("comments_before")).drop(
        "comments_before"
    )


def _with_comments(
    selected_pages: DataFrame, fetches: DataFrame, cap: int | None
) -> DataFrame:
    """Add the capped ``comments`` to materialized ``selected_pages``, joining on ``fetch_id``.

    If the pages are few enough to broadcast, no other response bodies are parsed or shuffled.
    Otherwise all bodies are parsed and truncated to ``cap`` comments before the shuffle.
    """
    if selected_pages.count() <= MAX_BROADCAST_PAGES:
        bodies = fetches.select("fetch_id", "error", "body").join(
            broadcast(selected_pages), "fetch_id"
        )
        pages = parse_fetches(bodies.withColumnRenamed("comment_count", "offered"))
    else:
        capped_comments = (
            col("comments") if cap is None else F.slice("comments", 1, cap)
        )
        parsed_fetches = parse_fetches(fetches).select(
            "fetch_id", capped_comments.alias("comments")
        )
        pages = selected_pages.withColumnRenamed("comment_count", "offered").join(
            parsed_fetches, "fetch_id"
        )
    comments = F.slice("comments", 1, col("offered")).alias("comments")
    return pages.select(*PAGE_KEY, "comments_before", comments)


def collect_comments(
    hits: DataFrame,
    pages: DataFrame,
    fetches: DataFrame,
    quotas: Quotas = DEFAULT_QUOTAS,
) -> DataFrame:
    """Return the tagged comments within the quotas, with a zero-based ``seq`` per product.

    Quotas are evaluated on the comment counts of the current ``pages``. Comment text is then
    read from the saved ``fetches`` for the selected pages only.
    """
    valid_pages = kept_pages(pages)
    cap = quotas.comments_per_video
    selected_hits = _select_hits_within_quotas(hits, valid_pages, quotas)
    selected_pages = materialize(
        limit_pages_to_comment_cap(
            filter_fetches_by_hits(selected_hits, valid_pages), cap
        ),
        "taken-pages",
    )
    hit_pages = _assign_page_offsets(
        selected_hits, _with_comments(selected_pages, fetches, cap)
    )
    return explode_page_comments(hit_pages).withColumn(
        "seq", col("seq") + col("item_pos") - 1
    )


def build_harvest_index(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute every tagged comment's ``seq`` without quotas, using only per-page comment counts."""
    valid_pages = materialize(kept_pages(pages), "page-sizes")
    item_pos = explode(sequence(lit(1), "comment_count"))
    seq = (col("seq") + col("item_pos") - 1).alias("seq")
    return (
        _assign_page_offsets(
            _select_hits_within_quotas(hits, valid_pages, NO_QUOTAS),
            limit_pages_to_comment_cap(valid_pages, None),
        )
        .withColumn("item_pos", item_pos)
        .select(
            "product", seq, "country", "video_rank", "video_id", "page_no", "item_pos"
        )
    )


def compute_quota_funnel(
    searches: DataFrame,
    pages: DataFrame,
    countries: DataFrame,
    quotas: Quotas = DEFAULT_QUOTAS,
    budget: int | None = DEFAULT_COMMENT_LIMIT,
) -> DataFrame:
    """Count the comments remaining after each successive quota, per search in a known country."""
    stages = {
        "available": col("available"),
        "after_video_limit": when(_is_within_video_limit(quotas), col("available")),
        "after_video_cap": col("offered"),
        "after_country_quota": when(col("taken"), col("offered")),
    }
    known_searches = _with_country_order(searches.select(*_SEARCH_KEY), countries)
    funnel = (
        _with_quota_decisions(
            get_known_country_hits(searches, countries), kept_pages(pages), quotas
        )
        .unionByName(known_searches, allowMissingColumns=True)
        .groupBy(*_SEARCH_KEY, "country_ord")
        .agg(
            *[
                coalesce(F.sum(remaining), lit(0)).alias(stage)
                for stage, remaining in stages.items()
            ]
        )
    )
    collected = col("after_country_quota")
    collected_before = exclusive_prefix_sum(collected, ["product"], ["country_ord"])
    after_budget = _cap_at_quota(collected_before + collected, budget) - _cap_at_quota(
        collected_before, budget
    )
    return funnel.select(*_SEARCH_KEY, *stages, after_budget.alias("after_budget"))


def compute_country_overlap(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the videos and comments shared by each pair of countries, per product."""
    video_countries = sort_array(collect_set(struct("country_ord", "country")))[
        "country"
    ]
    shared_videos = (
        hits.groupBy("product", "video_id")
        .agg(video_countries.alias("finders"))
        .filter(size("finders") > 1)
    )
    # The `finders` array has at most one entry per row of the country table.
    subsequent_countries = F.slice("finders", col("pos") + 2, size("finders"))
    return (
        _with_available_count(shared_videos, kept_pages(pages))
        .select("*", posexplode("finders").alias("pos", "country_a"))
        .select(
            "product",
            "country_a",
            explode(subsequent_countries).alias("country_b"),
            "available",
        )
        .groupBy("product", "country_a", "country_b")
        .agg(
            F.count("*").alias("shared_videos"),
            F.sum("available").alias("shared_comments"),
        )
    )


def find_fetch_failures(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the current searches and pages that failed or are unparsable, with the ``problem``."""
    failure_reason = (
        when(col("error").contains(COMMENTS_DISABLED), "comments disabled")
        .when(col("error").isNotNull(), "failed page")
        .otherwise("unreadable page")
    )
    failed_searches = searches.filter(col("video_ids").isNull()).select(
        lit("unreadable search").alias("problem"), *_SEARCH_KEY
    )
    failed_pages = pages.filter(col("comment_count").isNull()).select(
        failure_reason.alias("problem"), "video_id", "page_no"
    )
    return failed_searches.unionByName(failed_pages, allowMissingColumns=True)
