"""Queries for the result store, product requests and scheduled refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from renown.operators import comments, requests
from renown.operators.groups import get_most_frequent
from renown.operators.records import CONTENT_COLUMNS, get_valid_comments
from renown.plans import refresh
from renown.plans.collect import SavedResponses
from renown.plans.service import ReputationService
from renown.queries.inputs import (
    RUN_ID,
    read_decoded_records,
    load_lexicon_scorer,
    open_saved_topic,
    create_scratch_store,
    create_scratch_topic,
)
from renown.sources.tables import read_table

AS_OF = datetime(2024, 7, 1)


def _create_service(spark: SparkSession, sf_dir: str) -> ReputationService:
    return ReputationService(
        SavedResponses.in_folder(spark, sf_dir),
        create_scratch_topic(spark),
        create_scratch_store(spark, sf_dir),
        load_lexicon_scorer(spark, sf_dir),
    )


def resolve_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product for each request and the rule that resolved it."""
    resolved_df = requests.resolve_products(
        read_table(spark, sf_dir, "product_requests")
    )
    return resolved_df.select("request_id", "product", "resolved_by")


def pending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requested products that have no stored result."""
    requested_df = requests.get_requested_products(
        read_table(spark, sf_dir, "product_requests")
    )
    pending_df = requests.find_missing_products(
        requested_df, read_table(spark, sf_dir, "stored_comments")
    )
    return pending_df.drop("last_requested_at")


def stale_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products due for their 15-day refresh as of 1 July 2024."""
    refreshes_df = requests.get_successful_refreshes(
        read_table(spark, sf_dir, "product_requests")
    )
    return requests.find_stale_products(refreshes_df, AS_OF)


def request_waits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily requests by outcome, including those completed within the dashboard timeout."""
    return requests.summarize_request_outcomes(
        read_table(spark, sf_dir, "product_requests")
    )


def stored_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row and file counts for each stored product."""
    stored_df = read_table(spark, sf_dir, "stored_comments")
    return comments.get_product_file_stats(stored_df, col("_metadata.file_path"))


def product_store_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all stored comments for the product with the most rows."""
    top_products = get_most_frequent(
        read_table(spark, sf_dir, "stored_comments"), ["product"]
    )
    return create_scratch_store(spark, sf_dir).read(
        top_products[0].product if top_products else ""
    )


def union_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the stored comments with all valid comments on the topic."""
    topic_df = get_valid_comments(read_decoded_records(spark, sf_dir)).select(
        "product", "seq", *CONTENT_COLUMNS
    )
    stored_df = read_table(spark, sf_dir, "stored_comments")
    return comments.union_comments({"store": stored_df, "topic": topic_df})


def reputation_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite each product's stored result with its latest run and return the store contents."""
    topic = open_saved_topic(spark, sf_dir)
    store = create_scratch_store(spark, sf_dir)
    return refresh.refresh_store(topic, store, load_lexicon_scorer(spark, sf_dir))


def rescore_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore the store with the lexicon and summarize the sentiment changes per product."""
    return refresh.rescore_store(
        create_scratch_store(spark, sf_dir), load_lexicon_scorer(spark, sf_dir)
    )


def on_demand_reputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment counts per requested product, first collecting any not in the store."""
    requests_df = read_table(spark, sf_dir, "product_requests")
    return _create_service(spark, sf_dir).serve_requests(requests_df, RUN_ID)


def scheduled_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh every product due as of 1 July 2024 and return the outcomes."""
    requests_df = read_table(spark, sf_dir, "product_requests")
    return _create_service(spark, sf_dir).refresh_due(requests_df, AS_OF)
