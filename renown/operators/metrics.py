"""Binary classification metrics, computed from the logits and labels logged during training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from renown.functions.sentiment import NEGATIVE, POSITIVE
from renown.functions.tensors import cross_entropy, logit_margin
from renown.operators.groups import get_latest_records

_EPOCH_KEY = ("model_name", "epoch_no")


def _evaluate_predictions(training_log: DataFrame) -> DataFrame:
    """Return ``label``, ``prediction`` and ``loss``, all null for rows that cannot be evaluated."""
    label = col("label")
    margin = logit_margin(col("logits"))
    is_valid = label.isin(NEGATIVE, POSITIVE) & margin.isNotNull()
    return training_log.select(
        *_EPOCH_KEY,
        when(is_valid, label).alias("label"),
        when(is_valid, (margin > 0).cast("int")).alias("prediction"),
        when(is_valid, cross_entropy(margin, label)).alias("loss"),
    )


def compute_epoch_metrics(training_log: DataFrame) -> DataFrame:
    """Compute accuracy and mean loss per model and epoch.

    Only rows with a valid label and finite logits are evaluated.
    """
    correct_count = count_if(col("prediction") == col("label"))
    return (
        _evaluate_predictions(training_log)
        .groupBy(*_EPOCH_KEY)
        .agg(
            count("label").alias("evaluated"),
            count_if(col("label").isNull()).alias("skipped"),
            correct_count.alias("correct"),
            try_divide(correct_count, count("label")).alias("accuracy"),
            avg("loss").alias("mean_loss"),
        )
    )


def build_classification_report(training_log: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model's last epoch."""

    def build_class_counts(label: int) -> Column:
        is_actual = col("label") == label
        is_predicted = col("prediction") == label
        return struct(
            lit(label).alias("label"),
            count_if(is_actual).alias("support"),
            count_if(is_predicted).alias("predicted"),
            count_if(is_actual & is_predicted).alias("hits"),
        )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    class_counts = array(
        build_class_counts(NEGATIVE), build_class_counts(POSITIVE)
    ).alias("classes")
    epoch_counts = (
        _evaluate_predictions(training_log).groupBy(*_EPOCH_KEY).agg(class_counts)
    )
    true_positives = col("hits")
    support = col("support")
    predicted = col("predicted")
    return (
        get_latest_records(epoch_counts, ["model_name"], ["epoch_no"])
        .select("model_name", inline("classes"))
        .select(
            "*",
            safe_divide(true_positives, predicted).alias("precision_value"),
            safe_divide(true_positives, support).alias("recall_value"),
            safe_divide(2 * true_positives, support + predicted).alias("f1"),
        )
    )
