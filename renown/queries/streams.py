"""Queries that run each streaming job over a full input table and return its sink contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renown.queries.inputs import (
    load_lexicon_scorer,
    load_stop_words,
    open_saved_topic,
    create_scratch_store,
)
from renown.sources.scratch import materialize, scratch_path
from renown.sources.tables import read_table, stream_table
from renown.streaming import comments, reports
from renown.streaming.sinks import StreamSettings


def _read_record_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return open_saved_topic(spark, sf_dir).read_stream()


def _create_stream_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(scratch_path(spark, "checkpoint"))


def _create_stream_output(spark: SparkSession) -> tuple[str, StreamSettings]:
    return scratch_path(spark, "live"), _create_stream_settings(spark)


def stream_comment_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all fetched pages as a stream and return the resulting comments table."""
    pages_df = stream_table(spark, sf_dir, "comment_pages")
    return comments.ingest_pages(pages_df, *_create_stream_output(spark)).finish()


def stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every valid record in the stream."""
    scorer = load_lexicon_scorer(spark, sf_dir)
    return comments.score_records(
        _read_record_stream(spark, sf_dir), scorer, *_create_stream_output(spark)
    ).finish()


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stream so that each published comment appears once."""
    return comments.drop_redeliveries(
        _read_record_stream(spark, sf_dir), *_create_stream_output(spark)
    ).finish()


def stream_store_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the entire topic into the store and return the store contents."""
    store = create_scratch_store(spark, sf_dir)
    scorer = load_lexicon_scorer(spark, sf_dir)
    records_df = _read_record_stream(spark, sf_dir)
    return comments.start_store_refresh(
        records_df, store, scorer, _create_stream_settings(spark)
    ).finish()


def stream_country_reputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sentiment counts and verdicts per product, run and country for the live map."""
    scorer = load_lexicon_scorer(spark, sf_dir)
    countries_df = read_table(spark, sf_dir, "countries")
    records_df = _read_record_stream(spark, sf_dir)
    return reports.start_country_sentiment_stream(
        records_df, scorer, countries_df, *_create_stream_output(spark)
    ).finish()


def stream_daily_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sentiment by product and publication date."""
    records_df = _read_record_stream(spark, sf_dir)
    scorer = load_lexicon_scorer(spark, sf_dir)
    return reports.start_daily_sentiment_stream(
        records_df, scorer, *_create_stream_output(spark)
    ).finish()


def stream_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's most frequent terms for the live word cloud."""
    records_df = _read_record_stream(spark, sf_dir)
    stop_words = load_stop_words(spark, sf_dir)
    return reports.start_word_cloud_stream(
        records_df, stop_words, *_create_stream_output(spark)
    ).finish()


def stream_request_triggers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one collection order per requested product that has no stored result."""
    requests_df = stream_table(spark, sf_dir, "product_requests")
    stored_df = materialize(
        read_table(spark, sf_dir, "stored_comments").select("product").distinct()
    )
    return reports.start_collection_order_stream(
        requests_df, lambda: stored_df, *_create_stream_output(spark)
    ).finish()
