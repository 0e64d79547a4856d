"""Dashboard jobs that precompute each product's display data as five small tables.

The tables are stored together, bucketed by product, with each row tagged by its table. This lets
one commit update them atomically, and a product's page be read from a single bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    struct,
    when,
)

from renown.operators.reports import (
    compute_sentiment_distribution,
    list_product_countries,
    aggregate_country_sentiment,
    build_map_markers,
    sentiment_sum_aggs,
)
from renown.operators.terms import (
    CLOUD_SIZE,
    unpack_cloud_entries,
    get_stop_words,
    text_size_agg,
    build_word_cloud,
)
from renown.plans.parallel import run_concurrently
from renown.sources.scratch import materialize
from renown.sources.store import ProductStore
from renown.sources.tables import create_empty_df, create_products_df
from renown.sources.versioned import PackedRows, VersionedTable

DASHBOARD_COLUMNS = {
    "totals": "total bigint, pos_count bigint, neg_count bigint",
    "countries": "country string, first_seq bigint, list_pos int, is_default boolean",
    "shares": (
        "country string, sentiment int, class_name string, color string, comment_count bigint, "
        "share double"
    ),
    "markers": (
        "country string, latitude double, longitude double, pos_count bigint, neg_count bigint, "
        "color string, popup string, search_point string"
    ),
    "terms": "term string, term_rank int, frequency bigint, weight double",
}
PAGE_SCHEMA = (
    "product string, panel string, item string, place int, amount bigint, share double, "
    "color string, latitude double, longitude double, popup string"
)
# Word cloud terms sorted and written per task, assuming every cloud has the maximum size.
TASK_TERMS = 1_000_000


def _get_dashboard_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> VersionedTable:
    """Return the backing table. Rows have a product and a struct per table, exactly one non-null."""
    structs = ", ".join(
        f"{name} struct<{columns}>" for name, columns in DASHBOARD_COLUMNS.items()
    )
    return VersionedTable(
        spark, path, f"product string, {structs}", ["product"], buckets=buckets
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class Dashboard:
    """A view of the stored dashboard, optionally filtered by product."""

    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str, *products: str) -> Dashboard:
        """Read the dashboard at ``path``. If ``products`` are given, scan only their buckets."""
        table = _get_dashboard_table(spark, path)
        if not table.versions.committed():
            raise FileNotFoundError(f"No dashboard has been written to {path}")
        if not products:
            return cls(table.read())
        bucket_rows = table.read(create_products_df(spark, products))
        return cls(bucket_rows.filter(col("product").isin(*products)))

    def table(self, name: str) -> DataFrame:
        """Return one table: ``totals``, ``countries``, ``shares``, ``markers`` or ``terms``."""
        return self.rows.filter(col(name).isNotNull()).select("product", f"{name}.*")

    def summary(self) -> DataFrame:
        """Return one row per product with summary metrics from each table."""
        default_country = when(col("countries.is_default"), col("countries.country"))
        top_term = when(col("terms.term_rank") == 1, col("terms.term"))
        return self.rows.groupBy("product").agg(
            *[
                F.sum(f"totals.{name}").alias(name)
                for name in ("total", "pos_count", "neg_count")
            ],
            count("countries.country").alias("country_count"),
            F.max(default_country).alias("default_country"),
            count_if(col("markers.color") == "green").alias("green_markers"),
            count_if(col("markers.color") == "red").alias("red_markers"),
            F.max(top_term).alias("top_term"),
            count("shares.country").alias("share_rows"),
            count("terms.term").alias("term_rows"),
        )


def get_product_page(
    spark: SparkSession, path: str, product: str, country: str | None = None
) -> DataFrame:
    """Return a product's page as one row per ``panel`` and ``item``; empty for unknown products.

    The donut chart shows ``country``, which defaults to the product's first country.
    """
    dashboard = Dashboard.read(spark, path, product)

    def build_panel(
        name: str, rows: DataFrame, *passthrough_columns: str, **aliases: str
    ) -> DataFrame:
        columns = [col(source).alias(alias) for alias, source in aliases.items()]
        return rows.select(
            "product", lit(name).alias("panel"), *passthrough_columns, *columns
        )

    counts = dashboard.table("totals").toDF("product", "total", "positive", "negative")
    countries = dashboard.table("countries")
    shares = dashboard.table("shares")
    if country is None:
        country_shares = shares.join(
            countries.filter("is_default").select("country"), "country", "left_semi"
        )
    else:
        country_shares = shares.filter(col("country") == country)
    markers = dashboard.table("markers")
    terms = dashboard.table("terms")
    panels = [
        build_panel(
            "totals",
            counts.unpivot("product", None, "item", "amount"),
            "item",
            "amount",
        ),
        build_panel("countries", countries, item="country", place="list_pos"),
        build_panel(
            "donut",
            country_shares,
            "share",
            "color",
            item="class_name",
            amount="comment_count",
        ),
        build_panel(
            "map", markers, "color", "latitude", "longitude", "popup", item="country"
        ),
        build_panel(
            "cloud",
            terms,
            item="term",
            place="term_rank",
            amount="frequency",
            share="weight",
        ),
    ]
    return _union_by_name([create_empty_df(spark, PAGE_SCHEMA), *panels])


def build_dashboard(
    comments: DataFrame,
    countries: DataFrame,
    lexicon: DataFrame,
    path: str,
    buckets: int | None = None,
    reread: bool = False,
) -> Dashboard:
    """Write the five tables for all products, atomically replacing the previous build.

    Set ``reread`` if ``comments`` is a stored table, to avoid copying its text to scratch storage.
    """
    spark = comments.sparkSession
    _get_dashboard_table(spark, path, buckets).overwrite(
        _build_dashboard_rows(comments, countries, lexicon, reread)
    )
    return Dashboard.read(spark, path)


def update_dashboard(
    store: ProductStore,
    products: DataFrame,
    countries: DataFrame,
    lexicon: DataFrame,
    path: str,
) -> Dashboard:
    """Refresh only ``products``. Those with no stored comments are deleted from all five tables."""
    products = materialize(products.select("product").distinct(), "products")
    rows = _build_dashboard_rows(store.read(products), countries, lexicon)
    _get_dashboard_table(store.spark, path, store.layout().buckets).replace(
        rows, products, all_keys=True
    )
    return Dashboard.read(store.spark, path)


def _build_dashboard_rows(
    comments: DataFrame, countries: DataFrame, lexicon: DataFrame, reread: bool = False
) -> PackedRows:
    """Build the rows, reusing one aggregation for four tables and for sizing word cloud tasks.

    Most dashboard rows are terms, so each cloud stays packed in one row until it is written.
    """
    spark = comments.sparkSession
    if not reread:
        projected = comments.select("product", "seq", "text", "country", "sentiment")
        comments = materialize(projected, "comments")
    country_stats = materialize(
        aggregate_country_sentiment(comments, text_size_agg()), "tallies"
    )
    num_products, terms = run_concurrently(
        spark,
        lambda: country_stats.agg(approx_count_distinct("product")).first()[0],
        lambda: build_word_cloud(
            comments,
            get_stop_words(lexicon),
            packed=True,
            reread=True,
            sizes=country_stats,
        ),
    )
    tables = {
        "totals": country_stats.groupBy("product").agg(*sentiment_sum_aggs()),
        "countries": list_product_countries(country_stats),
        "shares": compute_sentiment_distribution(country_stats),
        "markers": build_map_markers(country_stats, countries),
        "terms": terms,
    }
    combined = _union_by_name(
        [
            df.select("product", struct(df.columns[1:]).alias(name))
            for name, df in tables.items()
        ]
    )
    num_tasks = math.ceil(num_products * CLOUD_SIZE / TASK_TERMS)
    return PackedRows(
        combined, _explode_terms, max(num_tasks, spark.sparkContext.defaultParallelism)
    )


def _explode_terms(rows: DataFrame) -> DataFrame:
    return rows.withColumn("terms", explode_outer(unpack_cloud_entries(col("terms"))))
