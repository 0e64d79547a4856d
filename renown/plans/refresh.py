"""Scoring jobs that load the store from the topic and rescore it after a model change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from renown.functions.sentiment import NEGATIVE, POSITIVE
from renown.models.scorer import Scorer
from renown.operators.joins import lookup_join
from renown.operators.records import (
    UNNAMED_PRODUCT,
    decode_records,
    get_latest_run_ids,
    get_latest_run_comments,
    get_rejected_records,
    get_valid_comments,
    clear_valid_raw_bytes,
)
from renown.operators.reports import sentiment_count_aggs
from renown.plans.parallel import run_concurrently
from renown.sources.scratch import materialize
from renown.sources.store import ALL_COLUMNS, ProductStore
from renown.sources.topic import Topic


def refresh_store(
    topic: Topic,
    store: ProductStore,
    scorer: Scorer,
    products: DataFrame | None = None,
    default_product: str = UNNAMED_PRODUCT,
    max_comments: int | None = None,
) -> DataFrame:
    """Score each product's latest run, replace its stored result and return the store's contents.

    If ``products`` is given, only those are refreshed. Each product is capped at ``max_comments``.
    Invalid records go to the store's rejects table. Products with a newer run already stored are
    left unchanged. The job is idempotent.
    """
    decoded = clear_valid_raw_bytes(decode_records(topic.read(), default_product))
    if products is not None:
        requested_products = products.select(
            "product", lit(True).alias("is_wanted")
        ).distinct()
        decoded = lookup_join(decoded, requested_products, ["product"], "left").filter(
            "is_wanted OR NOT is_valid"
        )
    decoded = materialize(decoded, "records")
    valid_comments = get_valid_comments(decoded)
    comments = get_latest_run_comments(
        valid_comments,
        max_comments,
        materialize(get_latest_run_ids(valid_comments), "runs"),
    )
    run_concurrently(
        decoded.sparkSession,
        lambda: store.rejects.upsert(get_rejected_records(decoded)),
        lambda: store.replace(scorer.score(comments)),
    )
    return store.read()


def rescore_store(store: ProductStore, scorer: Scorer) -> DataFrame:
    """Rescore every stored comment and return a per-product summary of sentiment changes."""
    previous_comments = store.read(columns=ALL_COLUMNS)
    store.rewrite(scorer.score(previous_comments))
    old = col("old_sentiment")
    new = col("sentiment")
    total, *class_counts = sentiment_count_aggs()
    return (
        previous_comments.select("product", "seq", new.alias("old_sentiment"))
        .join(store.read(columns=["product", "seq", "sentiment"]), ["product", "seq"])
        .groupBy("product")
        .agg(
            total,
            count_if((old == NEGATIVE) & (new == POSITIVE)).alias("to_positive"),
            count_if((old == POSITIVE) & (new == NEGATIVE)).alias("to_negative"),
            count_if(old.isNull() & new.isNotNull()).alias("newly_scored"),
            count_if(old.isNotNull() & new.isNull()).alias("newly_unscored"),
            *class_counts,
        )
    )
