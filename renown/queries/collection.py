"""Queries for product video search and comment collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renown.operators import harvest, responses, videos
from renown.operators.page_chains import summarize_page_chains
from renown.operators.requests import resolve_products
from renown.plans import collect
from renown.queries.inputs import RUN_ID, load_lexicon_scorer, create_scratch_topic
from renown.sources.scratch import scratch_path
from renown.sources.tables import read_table


def _read_latest_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return responses.get_latest_searches(
        read_table(spark, sf_dir, "search_responses", spread=True)
    )


def _hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return harvest.get_known_country_hits(
        _read_latest_searches(spark, sf_dir), read_table(spark, sf_dir, "countries")
    )


def _read_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "comment_pages", spread=True)


def _read_latest_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return responses.current_pages(_read_fetches(spark, sf_dir))


def search_results_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the latest search responses into ranked video ids."""
    return responses.explode_search_hits(_read_latest_searches(spark, sf_dir))


def comment_threads_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the latest fetch of each comment page into top-level comments."""
    return responses.explode_page_comments(
        _read_latest_pages(spark, sf_dir).select(*responses.PAGE_KEY, "comments")
    )


def drop_failed_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each video's fetch outcome and the number of pages and comments retained."""
    return responses.summarize_video_outcomes(_read_latest_pages(spark, sf_dir))


def cap_comments_per_video(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 comments of each video, across its pages."""
    limit = harvest.DEFAULT_QUOTAS.comments_per_video
    return responses.limit_comments_per_video(_read_latest_pages(spark, sf_dir), limit)


def page_token_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each video's pagination status and, if incomplete, the token to resume from."""
    return summarize_page_chains(_read_latest_pages(spark, sf_dir))


def tag_comment_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag each comment with the product and country of the search that returned its video."""
    return harvest.tag_comments(_hits(spark, sf_dir), _read_latest_pages(spark, sf_dir))


def record_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign zero-based sequence numbers to all comments per product, in collection order."""
    return harvest.build_harvest_index(
        _hits(spark, sf_dir), _read_latest_pages(spark, sf_dir)
    )


def country_soft_quota(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the videos selected until each country reaches its soft quota of 20 comments."""
    return harvest.compute_quota_decisions(
        _hits(spark, sf_dir), _read_latest_pages(spark, sf_dir)
    )


def quota_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the comments remaining after each quota, per product and country."""
    countries = read_table(spark, sf_dir, "countries")
    return harvest.compute_quota_funnel(
        _read_latest_searches(spark, sf_dir),
        _read_latest_pages(spark, sf_dir),
        countries,
    )


def country_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the videos and comments shared by each pair of countries, per product."""
    return harvest.compute_country_overlap(
        _hits(spark, sf_dir), _read_latest_pages(spark, sf_dir)
    )


def collect_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect all products' comments within quotas, publish to a new topic, and read it back."""
    published = collect.collect_and_publish(
        collect.SavedResponses.in_folder(spark, sf_dir),
        create_scratch_topic(spark),
        RUN_ID,
        problems=collect.get_fetch_failure_table(
            spark, scratch_path(spark, "problems")
        ),
    )
    return published.select("product", "run_id", "seq", "country", "updated_at", "text")


def fetch_problems(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List searches and pages to retry because their latest fetch failed or was malformed."""
    return harvest.find_fetch_failures(
        _read_latest_searches(spark, sf_dir), _read_latest_pages(spark, sf_dir)
    )


def geo_video_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find indexed videos for each requested product within 100 km of a country's coordinates."""
    return videos.search_videos(
        resolve_products(read_table(spark, sf_dir, "product_requests")),
        read_table(spark, sf_dir, "videos"),
        read_table(spark, sf_dir, "countries"),
    )


def top_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most relevant matching videos per requested product and country."""
    return videos.get_most_relevant_videos(geo_video_search(spark, sf_dir))


def video_reputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate comment sentiment per video."""
    video_index = read_table(spark, sf_dir, "videos")
    return videos.compute_video_verdicts(
        _read_fetches(spark, sf_dir), video_index, load_lexicon_scorer(spark, sf_dir)
    )


def geo_search_reputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate comment sentiment per product and country over the top geo search results."""
    hits = top_videos(spark, sf_dir)
    return videos.compute_search_verdicts(
        hits, _read_fetches(spark, sf_dir), load_lexicon_scorer(spark, sf_dir)
    )
