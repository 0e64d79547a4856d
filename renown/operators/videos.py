"""Batch product search over the video index, and video sentiment scoring from comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    count,
    explode,
    floor,
    isnan,
    sequence,
    size,
    struct,
    when,
)

from renown.functions.geo import KM_PER_DEGREE, distance_km, is_valid_coordinate
from renown.functions.text import words
from renown.models.scorer import Scorer
from renown.operators.groups import get_top_n_per_group
from renown.operators.joins import fan_out_join, lookup_join
from renown.operators.reports import (
    COUNT_COLUMNS,
    sentiment_sum_aggs,
    count_sentiments,
    with_verdict,
)
from renown.operators.responses import (
    apply_failure_rules,
    current_pages,
    filter_fetches_by_hits,
    explode_page_comments,
    parse_fetches,
)
from renown.sources.scratch import materialize

SEARCH_RADIUS_KM = 100.0


def find_nearby_videos(
    videos: DataFrame, countries: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Return one row per country and distinct video within ``radius_km`` of its coordinates.

    Latitudes are bucketed into bands one radius wide. A video can only match points in its
    own band or an adjacent one, which allows an equi-join on the band.
    """
    band = floor(col("latitude") * KM_PER_DEGREE / radius_km)
    centres = countries.select(
        "country",
        col("latitude").alias("centre_latitude"),
        col("longitude").alias("centre_longitude"),
        explode(sequence(band - 1, band + 1)).alias("band"),
    )
    coordinates = col("latitude"), col("longitude")
    distance = distance_km(
        col("centre_latitude"), col("centre_longitude"), *coordinates
    )
    return (
        videos.filter(is_valid_coordinate(*coordinates))
        .withColumn("band", band)
        .join(centres, "band")
        .select(
            "country", "video_id", "title", "relevance", distance.alias("distance_km")
        )
        .filter(col("distance_km") <= radius_km)
        .distinct()
    )


def search_videos(
    products: DataFrame,
    videos: DataFrame,
    countries: DataFrame,
    radius_km: float = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Find nearby videos per product and country whose title has every word of the product name.

    Each name's rarest word is the join key. This never misses a match, and avoids generating
    candidates from words that most titles share.
    """
    nearby_videos = find_nearby_videos(videos, countries, radius_km)
    titles = nearby_videos.withColumn(
        "title_words", array_distinct(words(col("title")))
    ).drop("title")
    postings = materialize(titles, "titles").withColumn("word", explode("title_words"))
    product_words = (
        products.select("product")
        .distinct()
        .withColumn("word", explode(array_distinct(words(col("product")))))
    )
    # A word absent from all titles has a null count and sorts first, so it yields no candidates.
    rarest_words = (
        lookup_join(product_words, postings.groupBy("word").count(), ["word"], "left")
        .groupBy("product")
        .agg(F.min(struct("count", "word"))["word"].alias("word"))
        .withColumn("name_words", words(col("product")))
    )
    candidates = fan_out_join(
        materialize(rarest_words, "names"), postings, "word", ["product"], ["video_id"]
    )
    matches = candidates.filter(size(array_except("name_words", "title_words")) == 0)
    return matches.select("product", "country", "video_id", "distance_km", "relevance")


def get_most_relevant_videos(matches: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most relevant videos per product and country. Null and NaN sort last."""
    relevance = when(~isnan("relevance"), col("relevance"))
    order_by = [relevance.desc_nulls_last(), "video_id"]
    ranked = get_top_n_per_group(
        matches, ["product", "country"], order_by, limit, "video_rank"
    )
    return ranked.select("product", "country", "video_rank", "video_id", "relevance")


def aggregate_video_sentiment(fetches: DataFrame, scorer: Scorer) -> DataFrame:
    """Count each video's retained comments by sentiment. Videos with none get zero counts.

    Fetches are scored map-side, so only counts are shuffled, never comment text.
    """
    comments = explode_page_comments(
        parse_fetches(fetches).select("fetch_id", "comments")
    )
    fetch_counts = count_sentiments(scorer.score(comments), ["fetch_id"])
    pages = apply_failure_rules(current_pages(fetches)).join(
        fetch_counts, "fetch_id", "left"
    )
    retained_counts = {name: when(col("kept"), col(name)) for name in COUNT_COLUMNS}
    return (
        pages.withColumns(retained_counts)
        .groupBy("video_id")
        .agg(*sentiment_sum_aggs())
    )


def compute_video_verdicts(
    fetches: DataFrame, videos: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return each fetched video's sentiment counts and verdict, with its title if indexed."""
    titles = videos.select("video_id", "title").distinct()
    video_counts = aggregate_video_sentiment(fetches, scorer).join(
        titles, "video_id", "left"
    )
    return with_verdict(video_counts.select("video_id", "title", *COUNT_COLUMNS))


def compute_search_verdicts(
    hits: DataFrame, fetches: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compute the verdict per product and country from all comments on its videos.

    Only videos in ``hits`` are scored, once each, even if several searches returned them.
    """
    hits = materialize(hits.select("product", "country", "video_id"), "hits")
    return with_verdict(
        lookup_join(
            hits,
            aggregate_video_sentiment(filter_fetches_by_hits(hits, fetches), scorer),
            ["video_id"],
            "left",
        )
        .groupBy("product", "country")
        .agg(count("*").alias("video_count"), *sentiment_sum_aggs())
    )
