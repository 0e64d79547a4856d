"""Reputation reports over scored comments.

Every report starts from sentiment counts. Partial aggregation reduces these to one row per
group, so very popular products do not cause data skew in later stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    row_number,
    struct,
    substring,
    try_divide,
    when,
)

from renown.functions.geo import format_coordinates
from renown.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    sentiment_color,
    class_name,
    popup_text,
    verdict_color,
)
from renown.functions.text import parse_publication_date
from renown.operators.groups import get_top_n_per_group
from renown.operators.joins import lookup_join
from renown.operators.records import (
    COMMENT_KEY,
    RECORD_ID_COLUMNS,
    deduplicate_comments,
    filter_to_latest_runs,
)

COUNT_COLUMNS = ("total", "pos_count", "neg_count")


def sentiment_count_aggs(count_column: str = "*") -> list[Column]:
    """Build ``total``, ``pos_count`` and ``neg_count`` aggregates. Totals include unscored rows."""
    return [
        count(count_column).alias("total"),
        count_if(col("sentiment") == POSITIVE).alias("pos_count"),
        count_if(col("sentiment") == NEGATIVE).alias("neg_count"),
    ]


def sentiment_sum_aggs() -> list[Column]:
    """Build aggregates that sum the sentiment counts, defaulting to 0 for empty input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS]


def count_sentiments(comments: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count total, positive and negative comments per group."""
    return comments.groupBy(*keys).agg(*sentiment_count_aggs())


def with_product_totals(products: DataFrame, comments: DataFrame) -> DataFrame:
    """Add each product's sentiment counts, with zeros for products without comments."""
    totals = lookup_join(
        products, count_sentiments(comments, ["product"]), ["product"], "left"
    )
    return totals.fillna(0, list(COUNT_COLUMNS))


def with_verdict(counts: DataFrame) -> DataFrame:
    """Add the verdict ``color`` based on the positive and negative counts."""
    return counts.withColumn("color", verdict_color(col("pos_count"), col("neg_count")))


def aggregate_country_sentiment(comments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count sentiments per product and country, with the minimum ``seq`` as ``first_seq``.

    Any ``extra_aggs`` are computed in the same pass.
    """
    first_seq = F.min("seq").alias("first_seq")
    return comments.groupBy("product", "country").agg(
        *sentiment_count_aggs(), first_seq, *extra_aggs
    )


def aggregate_latest_run_sentiment(scored: DataFrame) -> DataFrame:
    """Count sentiments per product and country in the scored records of each product's latest run.

    Text is dropped before the first shuffle, and the latest runs are selected after aggregation.
    """
    sentiments = deduplicate_comments(
        scored.select(*RECORD_ID_COLUMNS, *COMMENT_KEY, "country", "sentiment")
    )
    return filter_to_latest_runs(
        count_sentiments(sentiments, ["product", "run_id", "country"])
    ).drop("run_id")


def filter_to_known_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep rows whose country exactly matches a name in ``countries``."""
    matched = lookup_join(df, countries.select("country"), ["country"], "left_semi")
    return matched.select(*df.columns)


def with_coordinates(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country's ``latitude`` and ``longitude``, dropping rows with unknown countries."""
    geocoded = lookup_join(
        df, countries.select("country", "latitude", "longitude"), ["country"]
    )
    return geocoded.select(*df.columns, "latitude", "longitude")


def list_product_countries(counts: DataFrame) -> DataFrame:
    """Rank each product's countries by first appearance and mark the first as its default.

    The window runs over one aggregated row per country rather than individual comments.
    """
    position = row_number().over(
        Window.partitionBy("product").orderBy("first_seq", "country")
    )
    return (
        counts.filter(col("country").isNotNull())
        .select("product", "country", "first_seq", position.alias("list_pos"))
        .withColumn("is_default", col("list_pos") == 1)
    )


def compute_sentiment_distribution(counts: DataFrame) -> DataFrame:
    """Return donut chart data: each observed class's count and share per product and country."""
    class_counts = create_map(lit(POSITIVE), "pos_count", lit(NEGATIVE), "neg_count")
    sentiment = col("sentiment")
    comment_count = col("comment_count")
    return (
        counts.filter(col("country").isNotNull())
        .select("*", explode(class_counts).alias("sentiment", "comment_count"))
        .filter(comment_count > 0)
        .select(
            "product",
            "country",
            sentiment,
            class_name(sentiment).alias("class_name"),
            sentiment_color(sentiment).alias("color"),
            comment_count,
            (comment_count / (col("pos_count") + col("neg_count"))).alias("share"),
        )
    )


def compute_country_verdicts(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the coordinates, counts and verdict per product and known country."""
    return with_verdict(with_coordinates(counts, countries)).select(
        "product", "country", "latitude", "longitude", "pos_count", "neg_count", "color"
    )


def build_map_markers(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the country verdicts with popup text and formatted coordinates for the map."""
    return compute_country_verdicts(counts, countries).withColumns(
        {
            "popup": popup_text(col("country"), col("pos_count"), col("neg_count")),
            "search_point": format_coordinates(col("latitude"), col("longitude")),
        }
    )


def build_leaderboard(
    counts: DataFrame, countries: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top green and red products per country, ranked by absolute sentiment margin."""
    margin = col("pos_count") - col("neg_count")
    verdicts = with_verdict(filter_to_known_countries(counts, countries)).withColumn(
        "margin", margin
    )
    order_by = [F.abs("margin").desc(), "product"]
    ranked = get_top_n_per_group(
        verdicts, ["country", "color"], order_by, top_n, "place"
    )
    return ranked.select(
        "country", "color", "place", "product", "pos_count", "neg_count", "margin"
    )


def find_verdict_changes(
    old: DataFrame, new: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find markers that changed colour or were added or removed between two sets of country counts.

    Only products in both sets are compared. A missing marker has a null colour and counts of 0.
    """
    columns = ["product", "country", "pos_count", "neg_count"]
    combined = old.select(lit("old").alias("side"), *columns).union(
        new.select(lit("new"), *columns)
    )
    marker_lookup = countries.select("country", col("country").alias("marker"))

    def aggregate_counts(side: str) -> Column:
        counts = when(col("side") == side, struct("pos_count", "neg_count"))
        return F.max(counts).alias(side)

    def get_color(side: str) -> Column:
        color = verdict_color(col(f"{side}.pos_count"), col(f"{side}.neg_count"))
        return when(col(side).isNotNull(), color)

    # Group unknown countries under a null marker so the product still counts as present.
    markers = (
        lookup_join(combined, marker_lookup, ["country"], "left")
        .groupBy("product", "marker")
        .agg(aggregate_counts("old"), aggregate_counts("new"))
    )
    product_window = Window.partitionBy("product")
    in_both = (count("old").over(product_window) > 0) & (
        count("new").over(product_window) > 0
    )
    has_changed = col("marker").isNotNull() & ~get_color("old").eqNullSafe(
        get_color("new")
    )
    return (
        markers.withColumn("in_both", in_both)
        .filter(col("in_both") & has_changed)
        .select(
            "product",
            col("marker").alias("country"),
            get_color("old").alias("old_color"),
            get_color("new").alias("new_color"),
            *[
                coalesce(f"{side}.{sentiment}_count", lit(0)).alias(
                    f"{side}_{sentiment}"
                )
                for side in ("old", "new")
                for sentiment in ("pos", "neg")
            ],
        )
    )


def compute_monthly_trend(comments: DataFrame) -> DataFrame:
    """Count sentiments per product and publication month, with the cumulative positive share.

    Comments without a valid timestamp are grouped under a null month and excluded from the share.
    """
    timestamp = col("updated_at")
    month = col("published_month")
    year_month = when(
        parse_publication_date(timestamp).isNotNull(), substring(timestamp, 1, 7)
    )
    monthly_counts = count_sentiments(
        comments, ["product", year_month.alias("published_month")]
    )
    running_window = Window.partitionBy("product").orderBy(month.asc_nulls_last())
    positive, negative = (
        F.sum(name).over(running_window) for name in ("pos_count", "neg_count")
    )
    share = try_divide(positive, positive + negative)
    return monthly_counts.withColumn("running_share", when(month.isNotNull(), share))
