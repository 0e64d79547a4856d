"""Query the request log to resolve each run's product and find products that need a run."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    extract,
    lit,
    to_date,
    when,
)

from renown.operators.joins import lookup_join

FALLBACK_PRODUCT = "samsung S24"
REFRESH_INTERVAL = timedelta(days=15)
# A user waits 3 minutes for a new product, then polls ten times at 30-second intervals.
REQUEST_TIMEOUT = timedelta(seconds=180 + 9 * 30)


def resolve_products(
    requests: DataFrame, fallback_product: str = FALLBACK_PRODUCT
) -> DataFrame:
    """Add ``product`` and ``resolved_by``, coalescing the requested, default and fallback names."""
    resolved_by = (
        when(col("product_name").isNotNull(), "request")
        .when(col("default_product").isNotNull(), "default")
        .otherwise("built_in")
    )
    product = coalesce("product_name", "default_product", lit(fallback_product))
    return requests.withColumns({"product": product, "resolved_by": resolved_by})


def get_requested_products(requests: DataFrame) -> DataFrame:
    """Return the request count and the first and last request times for each product."""
    return (
        resolve_products(requests)
        .groupBy("product")
        .agg(
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def filter_by_products(df: DataFrame, products: DataFrame | None) -> DataFrame:
    """Keep rows for the given products, or all rows if ``products`` is ``None``."""
    if products is None:
        return df
    matched = lookup_join(
        df, products.select("product").distinct(), ["product"], "left_semi"
    )
    return matched.select(*df.columns)


def find_missing_products(products: DataFrame, stored: DataFrame) -> DataFrame:
    """Return products with no rows in ``stored``. Stale or unscored rows still count as present."""
    return products.join(stored.select("product").distinct(), "product", "left_anti")


def get_successful_refreshes(requests: DataFrame) -> DataFrame:
    """Return ``product`` and ``refreshed_at`` for each successful run with a logged finish time."""
    succeeded = (col("status") == "success") & col("finished_at").isNotNull()
    runs = resolve_products(requests.filter(succeeded))
    return runs.select("product", col("finished_at").alias("refreshed_at"))


def summarize_request_outcomes(
    requests: DataFrame, timeout: timedelta = REQUEST_TIMEOUT
) -> DataFrame:
    """Count user requests per day by outcome. The five outcomes sum to ``request_count``.

    Successful requests finished within ``timeout``, exceeded it, or have no logged duration.
    All other requests are either failed or unfinished.
    """
    succeeded = col("status") == "success"
    failed = col("status") == "failed"
    latency = col("finished_at") - col("requested_at")
    return (
        requests.filter(col("product_name").isNotNull())
        .groupBy(to_date("requested_at").alias("requested_on"))
        .agg(
            count("*").alias("request_count"),
            count_if(succeeded & (latency <= timeout)).alias("in_time"),
            count_if(succeeded & (latency > timeout)).alias("too_late"),
            count_if(succeeded & latency.isNull()).alias("untimed"),
            count_if(failed).alias("failed"),
            (count("*") - count_if(succeeded | failed)).alias("unfinished"),
        )
    )


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def utc_literal(dt: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal matching the tables in any session or host time zone."""
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def find_stale_products(
    refreshes: DataFrame, as_of: datetime, interval: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Return one row per product last refreshed at least ``interval`` before ``as_of``."""
    latest = refreshes.groupBy("product").agg(
        F.max("refreshed_at").alias("refreshed_at")
    )
    age = utc_literal(as_of) - col("refreshed_at")
    stale_products = latest.filter(
        col("refreshed_at") <= utc_literal(to_utc(as_of) - interval)
    )
    return stale_products.withColumn("age_days", extract(lit("DAY"), age))
