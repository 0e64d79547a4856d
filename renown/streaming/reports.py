"""Streaming reports that upsert changes to running aggregates into output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from renown.functions.text import parse_publication_date
from renown.models.scorer import Scorer
from renown.operators.records import (
    RECORD_ID_COLUMNS,
    decode_records,
    invalid_reason,
    get_valid_comments,
)
from renown.operators.reports import (
    COUNT_COLUMNS,
    filter_to_known_countries,
    count_sentiments,
    with_verdict,
)
from renown.operators.requests import find_missing_products, get_requested_products
from renown.operators.terms import CLOUD_SIZE, rank_terms, term_counts
from renown.streaming.sinks import (
    StreamingJob,
    StreamSettings,
    for_each_batch,
    kept,
    upsert_batch,
    upsert_into_table,
)
from renown.streaming.tables import (
    open_daily_sentiment_table,
    open_country_sentiment_table,
    open_collection_order_table,
    open_term_count_table,
    open_daily_reject_table,
)


def start_country_sentiment_stream(
    records: DataFrame,
    scorer: Scorer,
    countries: DataFrame,
    path: str,
    settings: StreamSettings,
) -> StreamingJob:
    """Maintain running sentiment counts and verdicts per product, run and known country."""
    table = open_country_sentiment_table(records.sparkSession, path)
    counts = count_sentiments(
        scorer.score(get_valid_comments(decode_records(records))), table.key
    )

    def build_country_verdicts(batch: DataFrame) -> DataFrame:
        return with_verdict(filter_to_known_countries(batch, countries))

    return upsert_into_table(
        counts, table, settings, "markers", prepare=build_country_verdicts
    )


def start_daily_sentiment_stream(
    records: DataFrame, scorer: Scorer, path: str, settings: StreamSettings
) -> StreamingJob:
    """Maintain running sentiment counts per product and publication date.

    Comments can arrive years late, so no watermark is used. Invalid records and those with an
    unparseable timestamp are logged by partition and offset (see ``open_daily_reject_table``).
    Each forms its own group in the same aggregation, so the topic is read only once.
    """
    spark = records.sparkSession
    published_on = parse_publication_date(col("updated_at"))
    table = open_daily_sentiment_table(spark, path)
    reject_table = open_daily_reject_table(spark, path)
    reason = coalesce(
        invalid_reason(), when(published_on.isNull(), "unreadable time")
    ).alias("reason")
    group_keys = [
        when(
            reason.isNull(), struct("product", published_on.alias("published_on"))
        ).alias("day"),
        when(reason.isNotNull(), struct(*RECORD_ID_COLUMNS, reason)).alias("record"),
    ]
    counts = count_sentiments(scorer.score(decode_records(records)), group_keys)

    def write_batch(batch: DataFrame) -> None:
        with kept(batch) as cached_df:
            upsert_batch(
                table,
                cached_df.dropna(subset="day").select("day.*", *COUNT_COLUMNS),
                settings,
            )
            upsert_batch(
                reject_table,
                cached_df.dropna(subset="record").select("record.*"),
                settings,
            )

    return StreamingJob(
        (for_each_batch(counts, write_batch, settings, "days"),), table.read
    )


def start_word_cloud_stream(
    records: DataFrame,
    stop_words: DataFrame,
    path: str,
    settings: StreamSettings,
    size: int = CLOUD_SIZE,
) -> StreamingJob:
    """Maintain running term counts. Reading the job returns each product's top ``size`` terms.

    Counts are keyed by stem, so singular and plural forms are combined across micro-batches.
    """
    counts = term_counts(get_valid_comments(decode_records(records)), stop_words)
    table = open_term_count_table(records.sparkSession, path)
    job = upsert_into_table(counts, table, settings, "terms")
    return StreamingJob(
        job.queries, lambda: rank_terms(table.read(), size=size).drop("weight")
    )


def start_collection_order_stream(
    requests: DataFrame,
    get_stored_products: Callable[[], DataFrame],
    path: str,
    settings: StreamSettings,
) -> StreamingJob:
    """Upsert one collection order per requested product that has no stored result.

    ``get_stored_products`` (for example, ``ProductStore.products``) is called on every
    micro-batch to pick up newly stored results.
    """
    table = open_collection_order_table(requests.sparkSession, path)

    def build_orders(batch: DataFrame) -> DataFrame:
        return find_missing_products(batch, get_stored_products())

    return upsert_into_table(
        get_requested_products(requests), table, settings, "orders", build_orders
    )
