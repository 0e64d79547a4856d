"""Column expressions for sentiment classes: 1 is positive, 0 is negative and null is unscored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, when

POSITIVE = 1
NEGATIVE = 0


def class_name(sentiment: Column) -> Column:
    """Map class 1 to ``positive`` and any other class to ``negative``, preserving nulls."""
    return when(sentiment == POSITIVE, "positive").when(
        sentiment.isNotNull(), "negative"
    )


def sentiment_color(sentiment: Column) -> Column:
    """Return the chart colour for a sentiment class."""
    return when(sentiment == POSITIVE, "green").when(sentiment == NEGATIVE, "red")


def verdict_color(pos_count: Column, neg_count: Column) -> Column:
    """Return green if positives outnumber negatives, otherwise red (including ties)."""
    return when(pos_count > neg_count, "green").otherwise("red")


def popup_text(country: Column, pos_count: Column, neg_count: Column) -> Column:
    """Format the popup text for a map marker."""
    return format_string(
        "%s: Positive - %d, Negative - %d", country, pos_count, neg_count
    )


def polarity_to_label(polarity: Column) -> Column:
    """Map review polarity to a class label: 1 to 0 and 2 to 1. Other values are unchanged."""
    return (
        when(polarity == 1, NEGATIVE).when(polarity == 2, POSITIVE).otherwise(polarity)
    )
