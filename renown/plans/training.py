"""Training jobs that fit, evaluate, save and apply a sentiment classifier."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if

from renown.models.classifier import (
    DEFAULT_CLASSIFIER,
    CLASSIFIER_SPECS,
    TextClassifier,
    compute_split_metrics,
)
from renown.models.lexicon import LexiconScorer
from renown.models.term_weights import WEIGHT_SCHEMA, fit_term_weights
from renown.operators.reviews import (
    count_reviews_by_label,
    build_labelled_examples,
    unusable_reviews,
    filter_valid_reviews,
)
from renown.plans.parallel import run_concurrently
from renown.plans.refresh import refresh_store
from renown.schemas import TABLE_SCHEMAS
from renown.sources.scratch import materialize
from renown.sources.store import ProductStore
from renown.sources.tables import create_small_df
from renown.sources.topic import Topic
from renown.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    "candidate int, description string, fit_rows bigint, held_out_rows bigint, correct bigint, "
    "accuracy double, chosen boolean"
)


@dataclass(frozen=True)
class TrainingReport:
    """Training results: valid review counts per label, train/holdout metrics and predictions."""

    balance: list[Row]
    metrics: list[Row]
    predictions: DataFrame


def get_rejected_review_table(spark: SparkSession, model_path: str) -> VersionedTable:
    """Return the table of reviews rejected by the last training run for ``model_path``."""
    schema = f"{TABLE_SCHEMAS['labelled_reviews']}, reason string"
    return VersionedTable(spark, f"{model_path}/unusable_reviews", schema)


def train_classifier(
    reviews: DataFrame, model_path: str, spec_name: str = DEFAULT_CLASSIFIER
) -> TrainingReport:
    """Fit on the training split of valid reviews, evaluate on both splits and save the model."""
    spark = reviews.sparkSession
    examples = build_labelled_examples(reviews)
    classifier, label_counts, _ = run_concurrently(
        spark,
        lambda: TextClassifier.fit(examples.filter(~col("held_out")), spec_name),
        lambda: sorted(count_reviews_by_label(filter_valid_reviews(reviews)).collect()),
        lambda: get_rejected_review_table(spark, model_path).overwrite(
            unusable_reviews(reviews)
        ),
    )
    scored, _ = run_concurrently(
        spark,
        lambda: materialize(classifier.score(examples).drop("text"), "predictions"),
        lambda: classifier.save(spark, model_path),
    )
    metrics = sorted(compute_split_metrics(scored).collect())
    _log.info("Label balance: %s", label_counts)
    _log.info("Quality: %s", metrics)
    return TrainingReport(
        label_counts, metrics, scored.withColumnRenamed("sentiment", "prediction")
    )


def select_classifier(reviews: DataFrame, model_path: str) -> DataFrame:
    """Compare all classifier specs on the same split and save the best by holdout accuracy."""
    spark = reviews.sparkSession
    examples = materialize(build_labelled_examples(reviews), "examples")
    held_out = col("held_out")
    train_count, holdout_count = examples.agg(
        count_if(~held_out), count_if(held_out)
    ).first()

    def fit_and_evaluate(spec_name: str) -> tuple[TextClassifier, int]:
        classifier = TextClassifier.fit(examples.filter(~held_out), spec_name)
        scored = classifier.score(examples.filter(held_out))
        return (
            classifier,
            scored.agg(count_if(col("sentiment") == col("label"))).first()[0],
        )

    classifiers, correct_counts = zip(
        *run_concurrently(
            spark, *[partial(fit_and_evaluate, name) for name in CLASSIFIER_SPECS]
        )
    )
    best_index = correct_counts.index(max(correct_counts))
    classifiers[best_index].save(spark, model_path)
    comparison = [
        {
            "candidate": index + 1,
            "description": spec.description,
            "fit_rows": train_count,
            "held_out_rows": holdout_count,
            "correct": correct_counts[index],
            "accuracy": (
                correct_counts[index] / holdout_count if holdout_count else None
            ),
            "chosen": index == best_index,
        }
        for index, spec in enumerate(CLASSIFIER_SPECS.values())
    ]
    return create_small_df(spark, comparison, _COMPARISON_SCHEMA)


def verify_saved_classifier(reviews: DataFrame, model_path: str) -> DataFrame:
    """Fit on all valid reviews and compare predictions before and after a save/load round trip."""
    spark = reviews.sparkSession
    classifier = TextClassifier.fit(build_labelled_examples(reviews))
    classifier.save(spark, model_path)
    df = reviews.select("review_id", col("reviews").alias("text"))
    for suffix, model in (
        ("before", classifier),
        ("after", TextClassifier.load(spark, model_path)),
    ):
        df = model.score(df).withColumnRenamed("sentiment", f"prediction_{suffix}")
    before = col("prediction_before")
    after = col("prediction_after")
    return df.select(
        "review_id", before, after, before.eqNullSafe(after).alias("agrees")
    )


def score_with_saved_classifier(
    model_path: str, topic: Topic, store: ProductStore
) -> DataFrame:
    """Refresh the store from the topic's latest runs using the classifier at ``model_path``."""
    return refresh_store(
        topic, store, TextClassifier.load(store.versions.spark, model_path)
    )


def get_weight_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of learned term weights."""
    return VersionedTable(spark, path, WEIGHT_SCHEMA)


def load_weight_scorer(spark: SparkSession, path: str) -> LexiconScorer:
    """Load a lexicon scorer with the latest weights written to ``path``."""
    table = get_weight_table(spark, path)
    if not table.versions.committed():
        raise FileNotFoundError(f"No weights have been written to {path}")
    return LexiconScorer(table.read())


def learn_weights(reviews: DataFrame, lexicon: DataFrame, path: str) -> DataFrame:
    """Fit weights for the lexicon's terms on all valid reviews and write them to ``path``."""
    table = get_weight_table(reviews.sparkSession, path)
    table.overwrite(fit_term_weights(build_labelled_examples(reviews), lexicon))
    return table.read()
