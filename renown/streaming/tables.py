"""Output tables of the streaming jobs. Any process can read them while a job is running."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, nullif

from renown.operators.groups import get_latest_records
from renown.operators.responses import COMMENT_LIST_SCHEMA, FETCH_ORDER, PAGE_KEY
from renown.session import get_shuffle_partitions
from renown.sources.versioned import VersionedTable

# Upper bound on the average bytes of stored term counts merged per task.
MERGE_BYTES = 8 << 20

_COUNTS_SCHEMA = "total bigint, pos_count bigint, neg_count bigint"


def open_page_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of comments per page, keeping the latest fetch regardless of arrival order."""
    schema = (
        "video_id string, page_no int, fetched_at timestamp_ntz, fetch_id bigint, "
        f"comments {COMMENT_LIST_SCHEMA}"
    )
    return VersionedTable(
        spark,
        path,
        schema,
        PAGE_KEY,
        merge=lambda pages_df: get_latest_records(pages_df, PAGE_KEY, FETCH_ORDER),
    )


def open_country_sentiment_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of sentiment counts and overall sentiment per product, run and country."""
    schema = (
        f"product string, run_id bigint, country string, {_COUNTS_SCHEMA}, color string"
    )
    return VersionedTable(spark, path, schema, ["product", "run_id", "country"])


def open_daily_sentiment_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of sentiment counts per product and publication date."""
    schema = f"product string, published_on date, {_COUNTS_SCHEMA}"
    return VersionedTable(spark, path, schema, ["product", "published_on"])


def open_daily_reject_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of records rejected from the daily counts at ``path``, with their reasons."""
    schema = "partition_no int, record_offset bigint, reason string"
    return VersionedTable(
        spark, f"{path}/undated", schema, ["record_offset", "partition_no"]
    )


def open_term_count_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of term frequencies per product."""
    schema = "product string, stem string, term string, frequency bigint"
    key_cols = ["product", "stem"]

    def get_latest_counts(counts_df: DataFrame) -> DataFrame:
        # Each key has one row per batch, so map-side aggregation would barely reduce the shuffle.
        # Unaggregated rows in file order compress much better, and most terms equal their stem.
        num_partitions = max(
            get_shuffle_partitions(spark),
            math.ceil(table.pending_bytes() / MERGE_BYTES),
        )
        partitioned_df = counts_df.withColumn(
            "term", nullif("term", "stem")
        ).repartition(num_partitions, *key_cols)
        return get_latest_records(partitioned_df, key_cols, ["version"]).withColumn(
            "term", coalesce("term", "stem")
        )

    table = VersionedTable(spark, path, schema, key_cols, merge=get_latest_counts)
    return table


def open_collection_order_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of collection orders, keyed by product."""
    schema = (
        "product string, request_count bigint, "
        "first_requested_at timestamp_ntz, last_requested_at timestamp_ntz"
    )
    return VersionedTable(spark, path, schema, ["product"])
