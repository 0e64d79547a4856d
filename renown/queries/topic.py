"""Queries that publish, decode, audit and score records on the comment topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from renown.functions.compute_once import with_computed_columns
from renown.functions.tensors import pad_token_ids
from renown.models.network import OnnxScorer, export_lexicon_to_onnx
from renown.operators import records, reports
from renown.operators.estimates import estimate_positive_shares
from renown.operators.records import COMMENT_KEY, CONTENT_COLUMNS, RECORD_ID_COLUMNS
from renown.plans.collect import publish
from renown.plans.history import VerdictHistory
from renown.queries.inputs import (
    RUN_ID,
    read_decoded_records,
    load_lexicon_scorer,
    load_lexicon_tokenizer,
    open_saved_topic,
    create_scratch_topic,
)
from renown.sources.scratch import scratch_path
from renown.sources.tables import read_table


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records.decode_values(open_saved_topic(spark, sf_dir).read()).select(
        *RECORD_ID_COLUMNS, "text"
    )


def _comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records.get_valid_comments(read_decoded_records(spark, sf_dir))


def _latest_run_sentiment_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sentiment counts for each product's latest run.

    Lexicon scoring is cheaper than a shuffle, so all runs are scored before selecting the latest.
    """
    return reports.aggregate_latest_run_sentiment(
        load_lexicon_scorer(spark, sf_dir).score(_comments(spark, sf_dir))
    )


def topic_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read every topic record as delivered, with its raw key and value."""
    return open_saved_topic(spark, sf_dir).read()


def encode_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize the stored comments as binary key-value records for publishing."""
    return records.encode_records(read_table(spark, sf_dir, "stored_comments"), RUN_ID)


def topic_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored comments onto a new topic, and read its records back as text."""
    topic = create_scratch_topic(spark)
    publish(read_table(spark, sf_dir, "stored_comments", spread=True), topic, RUN_ID)
    return records.decode_keys(topic.read()).select(
        "product",
        "seq",
        col("record_key").cast("string"),
        col("record_value").cast("string"),
    )


def decode_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each record's key and value into columns and flag invalid records."""
    return read_decoded_records(spark, sf_dir).select(
        *RECORD_ID_COLUMNS, *COMMENT_KEY, *CONTENT_COLUMNS, "is_valid"
    )


def topic_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, duplicate, conflicting and malformed records per published run."""
    return records.audit_deliveries(read_decoded_records(spark, sf_dir))


def scoring_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 comments of each product's latest run."""
    latest_run_df = records.get_latest_run_comments(
        _comments(spark, sf_dir), records.DEFAULT_COMMENT_LIMIT
    )
    return latest_run_df.select("product", "seq", "run_id", *CONTENT_COLUMNS)


def project_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select only the ``text`` column of each record."""
    return _texts(spark, sf_dir).select("text")


def score_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each record's sentiment score and class using the lexicon."""
    return load_lexicon_scorer(spark, sf_dir).score(_texts(spark, sf_dir)).drop("text")


def project_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select only the ``sentiment`` column of each scored record."""
    return score_sentiment(spark, sf_dir).select("sentiment")


def tokenize_fixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each non-null text on the topic as 512 token IDs for model inference."""
    tokenizer = load_lexicon_tokenizer(spark, sf_dir)
    text, token_ids = col("text"), col("ids")
    texts_df = _texts(spark, sf_dir).filter(text.isNotNull())
    return with_computed_columns(texts_df, ids=tokenizer.token_ids(text)).select(
        *RECORD_ID_COLUMNS,
        size(token_ids).alias("token_count"),
        pad_token_ids(token_ids, tokenizer.max_length).alias("input_ids"),
    )


def exported_network_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the lexicon weights as an ONNX model, then score every record with it."""
    model_path = f"{scratch_path(spark, 'network')}/weights.onnx"
    export_lexicon_to_onnx(read_table(spark, sf_dir, "lexicon"), model_path)
    scorer = OnnxScorer(spark, model_path, load_lexicon_tokenizer(spark, sf_dir))
    return scorer.score(_texts(spark, sf_dir)).drop("text")


def topic_country_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-country sentiment verdicts from each product's latest run on the topic."""
    countries_df = read_table(spark, sf_dir, "countries")
    return reports.compute_country_verdicts(
        _latest_run_sentiment_counts(spark, sf_dir), countries_df
    )


def verdict_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the verdicts that would change if the latest runs replaced the stored results."""
    return reports.find_verdict_changes(
        reports.aggregate_country_sentiment(
            read_table(spark, sf_dir, "stored_comments")
        ),
        _latest_run_sentiment_counts(spark, sf_dir),
        read_table(spark, sf_dir, "countries"),
    )


def verdict_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return periods of consecutive runs with the same verdict, per product and country."""
    history = VerdictHistory(spark, scratch_path(spark, "history"))
    scored_df = load_lexicon_scorer(spark, sf_dir).score(_comments(spark, sf_dir))
    history.add(scored_df, read_table(spark, sf_dir, "countries"))
    return history.periods()


def sampled_reputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each product's positive share from 100 random comments in its latest run."""
    deduplicated_df = records.deduplicate_comments(_comments(spark, sf_dir))
    return estimate_positive_shares(deduplicated_df, load_lexicon_scorer(spark, sf_dir))
