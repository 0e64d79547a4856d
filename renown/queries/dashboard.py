"""Reports over the stored comments: counts, shares, overall sentiment, trends and word clouds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from renown.functions.sentiment import NEGATIVE, POSITIVE, sentiment_color, class_name
from renown.operators import estimates, reports, terms
from renown.operators.comments import (
    apply_filters,
    build_comment_filter,
    build_corpus_chunks,
)
from renown.operators.groups import get_most_frequent
from renown.plans.dashboard import Dashboard, build_dashboard, get_product_page
from renown.queries.inputs import load_stop_words, load_lexicon_tokenizer
from renown.sources.scratch import scratch_path
from renown.sources.tables import read_table


def _read_stored_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "stored_comments")


def _read_repartitioned_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "stored_comments", spread=True)


def _load_country_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.aggregate_country_sentiment(_read_stored_comments(spark, sf_dir))


def _read_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "countries")


def reputation_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, positive and negative comments per product."""
    return reports.count_sentiments(_read_stored_comments(spark, sf_dir), ["product"])


def distinct_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each product's countries in order of first appearance."""
    return reports.list_product_countries(_load_country_sentiment(spark, sf_dir))


def filter_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter comments by country (France), by sentiment (negative) and by both."""
    filters = {
        "country": build_comment_filter(country="France"),
        "sentiment": build_comment_filter(sentiment=NEGATIVE),
        "both": build_comment_filter(country="France", sentiment=NEGATIVE),
    }
    return apply_filters(_read_stored_comments(spark, sf_dir), filters)


def sentiment_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sentiment class name and chart colour for each stored comment."""
    sentiment = col("sentiment")
    label_cols = class_name(sentiment).alias("class_name"), sentiment_color(
        sentiment
    ).alias("color")
    return _read_stored_comments(spark, sf_dir).select(
        "product", "seq", sentiment, *label_cols
    )


def country_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return map coordinates for each stored comment from a known country."""
    comment_countries = _read_stored_comments(spark, sf_dir).select(
        "product", "seq", "country"
    )
    return reports.with_coordinates(comment_countries, _read_countries(spark, sf_dir))


def sentiment_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sentiment distribution per product and country for the donut chart."""
    return reports.compute_sentiment_distribution(
        _load_country_sentiment(spark, sf_dir)
    )


def country_reputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a map marker per product and known country."""
    return reports.build_map_markers(
        _load_country_sentiment(spark, sf_dir), _read_countries(spark, sf_dir)
    )


def marker_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the popup text and formatted search coordinates of each map marker."""
    return country_reputation(spark, sf_dir).select(
        "product", "country", "popup", "search_point"
    )


def country_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten and bottom ten products by net sentiment in each country."""
    return reports.build_leaderboard(
        _load_country_sentiment(spark, sf_dir), _read_countries(spark, sf_dir)
    )


def reputation_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each product's sentiment by month of publication."""
    return reports.compute_monthly_trend(_read_stored_comments(spark, sf_dir))


def product_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each product's comments in sequence order, in chunks of 100 comments."""
    return build_corpus_chunks(_read_stored_comments(spark, sf_dir))


def term_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute term frequencies per product, merging singular and plural forms."""
    counts = terms.term_counts(
        _read_repartitioned_comments(spark, sf_dir), load_stop_words(spark, sf_dir)
    )
    return counts.drop("stem")


def term_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the bigram collocations that each product's word cloud treats as terms."""
    return terms.find_collocations(
        _read_stored_comments(spark, sf_dir),
        load_stop_words(spark, sf_dir),
        reread=True,
    )


def top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's 200 most frequent words and phrases, with their weights."""
    return terms.build_word_cloud(
        _read_stored_comments(spark, sf_dir),
        load_stop_words(spark, sf_dir),
        reread=True,
    )


def praise_and_complaint_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build separate word clouds for each product's positive and negative comments."""
    group_cols = ["product", "sentiment"]
    scored = _read_repartitioned_comments(spark, sf_dir).filter(
        col("sentiment").isin(NEGATIVE, POSITIVE)
    )
    return terms.rank_terms(
        terms.term_counts(scored, load_stop_words(spark, sf_dir), group_cols),
        group_cols,
    )


def approx_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent words per known country, across all products."""
    comments = reports.filter_to_known_countries(
        _read_repartitioned_comments(spark, sf_dir), _read_countries(spark, sf_dir)
    )
    return estimates.estimate_frequent_words(comments, load_stop_words(spark, sf_dir))


def approx_distinct_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct comments per product."""
    return estimates.estimate_distinct_comments(_read_stored_comments(spark, sf_dir))


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quantiles of comment length in tokens per known country."""
    comments = reports.filter_to_known_countries(
        _read_repartitioned_comments(spark, sf_dir), _read_countries(spark, sf_dir)
    )
    return estimates.compute_length_quantiles(
        comments, load_lexicon_tokenizer(spark, sf_dir)
    )


def _write_dashboard(spark: SparkSession, sf_dir: str) -> str:
    path = scratch_path(spark, "dashboard")
    lexicon = read_table(spark, sf_dir, "lexicon")
    build_dashboard(
        _read_stored_comments(spark, sf_dir),
        _read_countries(spark, sf_dir),
        lexicon,
        path,
        reread=True,
    )
    return path


def dashboard_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the five dashboard tables and return one summary row per product."""
    summary = Dashboard.read(spark, _write_dashboard(spark, sf_dir)).summary()
    return summary.drop("share_rows", "term_rows")


def product_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dashboard and return the page for the product with the most stored comments."""
    most_frequent = get_most_frequent(_read_stored_comments(spark, sf_dir), ["product"])
    product = most_frequent[0].product if most_frequent else ""
    return get_product_page(spark, _write_dashboard(spark, sf_dir), product)
