"""Queries that prepare labelled reviews and train and evaluate sentiment models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from renown.functions import tensors
from renown.functions.sentiment import class_name, polarity_to_label
from renown.models import epochs
from renown.models.classifier import TextClassifier
from renown.operators import metrics, reviews
from renown.plans import training
from renown.queries.inputs import load_lexicon_tokenizer, open_saved_topic
from renown.sources.scratch import scratch_path
from renown.sources.store import ProductStore
from renown.sources.tables import read_table

PREVIEW_SLICES = {"head": range(5), "training": range(10_000), "single": range(77, 78)}


def _read_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labelled_reviews")


def _read_repartitioned_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labelled_reviews", spread=True)


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 5 reviews, the first 10,000, and the review at index 77."""
    return reviews.preview_slices(
        _read_reviews(spark, sf_dir), "review_id", PREVIEW_SLICES
    )


def remap_polarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each review's polarity to a training label and add its exclusion reason, if any."""
    return _read_reviews(spark, sf_dir).select(
        "review_id",
        "polarity",
        polarity_to_label(col("polarity")).alias("label"),
        reviews.unusable_reason().alias("unusable_reason"),
    )


def label_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reviews per training label."""
    return reviews.count_reviews_by_label(_read_reviews(spark, sf_dir))


def tokenize_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return labels and token IDs for the usable reviews, padded to the longest sequence."""
    examples_df = reviews.build_labelled_examples(
        _read_repartitioned_reviews(spark, sf_dir)
    )
    return reviews.pad_to_longest(examples_df, load_lexicon_tokenizer(spark, sf_dir))


def training_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the usable reviews into batches of 32."""
    examples_df = reviews.build_labelled_examples(_read_reviews(spark, sf_dir))
    return reviews.assign_shuffled_batches(examples_df.select("review_id", "label"))


def attention_mask(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the attention mask and non-padding token count for each logged example."""
    input_ids = col("input_ids")
    return read_table(spark, sf_dir, "model_io").select(
        "row_id",
        tensors.attention_mask(input_ids).alias("attention_mask"),
        tensors.count_non_padding_tokens(input_ids).alias("real_tokens"),
    )


def logits_argmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted class and class name from each logged example's logits."""
    model_io_df = read_table(spark, sf_dir, "model_io")
    predictions_df = model_io_df.select(
        "row_id", tensors.argmax(col("logits")).alias("prediction")
    )
    return predictions_df.withColumn("class_name", class_name(col("prediction")))


def model_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and mean loss for each logged model and epoch."""
    return metrics.compute_epoch_metrics(read_table(spark, sf_dir, "model_io"))


def class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class for each logged model's last epoch."""
    return metrics.build_classification_report(read_table(spark, sf_dir, "model_io"))


def train_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a classifier, and return its prediction for every usable review."""
    model_path = scratch_path(spark, "model")
    return training.train_classifier(
        _read_repartitioned_reviews(spark, sf_dir), model_path
    ).predictions


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each review's predicted class before and after saving and reloading the model."""
    model_path = scratch_path(spark, "model")
    return training.verify_saved_classifier(
        _read_repartitioned_reviews(spark, sf_dir), model_path
    )


def model_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare three classifier types on the same held-out reviews."""
    return training.select_classifier(
        _read_repartitioned_reviews(spark, sf_dir), scratch_path(spark, "model")
    )


def saved_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a model, then reload it to score the topic and populate a new store."""
    model_path = scratch_path(spark, "model")
    TextClassifier.fit(
        reviews.build_labelled_examples(_read_repartitioned_reviews(spark, sf_dir))
    ).save(spark, model_path)
    store = ProductStore(spark, scratch_path(spark, "store"))
    stored_df = training.score_with_saved_classifier(
        model_path, open_saved_topic(spark, sf_dir), store
    )
    return stored_df.drop("updated_at")


def training_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier for 30 epochs and return its loss and accuracy after each one."""
    return epochs.compute_training_curve(
        reviews.build_labelled_examples(_read_repartitioned_reviews(spark, sf_dir))
    )


def fit_term_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn new weights for the lexicon terms from the reviews."""
    lexicon_df = read_table(spark, sf_dir, "lexicon")
    weights_path = scratch_path(spark, "weights")
    return training.learn_weights(
        _read_repartitioned_reviews(spark, sf_dir), lexicon_df, weights_path
    )
