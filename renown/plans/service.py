"""Serve product sentiment results on request and refresh them on a schedule."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from renown.models.scorer import Scorer
from renown.operators.harvest import DEFAULT_QUOTAS, Quotas
from renown.operators.records import DEFAULT_COMMENT_LIMIT
from renown.operators.reports import (
    COUNT_COLUMNS,
    sentiment_count_aggs,
    with_product_totals,
)
from renown.operators.requests import (
    REFRESH_INTERVAL,
    to_utc,
    find_missing_products,
    get_requested_products,
    find_stale_products,
    get_successful_refreshes,
    utc_literal,
)
from renown.plans.collect import SavedResponses, collect_and_publish
from renown.sources.scratch import materialize
from renown.sources.store import ProductStore
from renown.sources.topic import Topic


@dataclass(frozen=True)
class ReputationService:
    """Orchestrates the collection, publishing, scoring and storage of product comments.

    Every step is idempotent, so an interrupted run can be retried with the same run id or
    as-of time.
    """

    answers: SavedResponses
    topic: Topic
    store: ProductStore
    scorer: Scorer
    quotas: Quotas = DEFAULT_QUOTAS
    budget: int | None = DEFAULT_COMMENT_LIMIT

    def renew(self, products: DataFrame, run_id: int) -> None:
        """Collect comments for ``products`` and overwrite their rows, even if none are found."""
        comments = collect_and_publish(
            self.answers, self.topic, run_id, products, self.quotas
        )
        if self.budget is not None:
            comments = comments.filter(col("seq") < self.budget)
        completed_runs = products.withColumn("run_id", lit(run_id))
        self.store.replace(self.scorer.score(comments), completed_runs)

    def pending(self, products: DataFrame, run_id: int) -> DataFrame:
        """Return products with no stored rows, unless this or a later run found no comments."""
        processed = self.store.runs(products).filter(
            col("has_rows") | (col("run_id") >= run_id)
        )
        return find_missing_products(products, processed)

    def serve_requests(self, requests: DataFrame, run_id: int) -> DataFrame:
        """Return totals per requested product, first collecting any with no stored result.

        ``served_from`` is ``store``, ``collected`` (by this run) or ``none`` (no comments found).
        """
        requested = materialize(
            get_requested_products(requests).select("product"), "wanted"
        )
        self.renew(materialize(self.pending(requested, run_id), "pending"), run_id)
        totals = (
            self.store.read(requested, ["product", "sentiment", "run_id"])
            .groupBy("product")
            .agg(F.max("run_id").alias("run_id"), *sentiment_count_aggs())
        )
        source = (
            when(col("total").isNull(), "none")
            .when(col("run_id") == run_id, "collected")
            .otherwise("store")
        )
        results = requested.join(totals, "product", "left")
        return results.select(
            "product", source.alias("served_from"), *COUNT_COLUMNS
        ).fillna(0)

    def refresh_due(
        self,
        requests: DataFrame,
        as_of: datetime,
        interval: timedelta = REFRESH_INTERVAL,
    ) -> DataFrame:
        """Refresh each product once if its last refresh is at least ``interval`` old.

        ``outcome`` is ``replaced``, ``cleared`` (no comments found) or ``skipped`` (no saved
        search, so the product keeps its rows and stays due). The run id is ``as_of`` in epoch
        seconds.
        """
        refresh_log = self.store.refresh_log
        stale = find_stale_products(
            get_successful_refreshes(requests).union(refresh_log.read()),
            as_of,
            interval,
        )
        stale = materialize(stale, "stale")
        searched = self.answers.search_responses.select(
            "product", lit(True).alias("searched")
        )
        due = materialize(
            with_product_totals(stale, self.store.read(stale))
            .select("product", col("total").alias("rows_before"))
            .join(searched.distinct(), "product", "left"),
            "due",
        )
        to_refresh = due.filter("searched").select("product")
        self.renew(to_refresh, int(to_utc(as_of).timestamp()))
        refresh_log.upsert(to_refresh.withColumn("refreshed_at", utc_literal(as_of)))
        outcome = (
            when(col("searched").isNull(), "skipped")
            .when(col("total") > 0, "replaced")
            .otherwise("cleared")
        )
        return with_product_totals(due, self.store.read(due)).select(
            "product", outcome.alias("outcome"), "rows_before", *COUNT_COLUMNS
        )
