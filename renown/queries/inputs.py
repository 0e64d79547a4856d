"""Shared query inputs, loaded from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renown.models.lexicon import LexiconScorer
from renown.models.tokenizer import Tokenizer
from renown.operators.records import decode_records
from renown.operators.terms import get_stop_words
from renown.sources.scratch import scratch_path
from renown.sources.store import ProductStore
from renown.sources.tables import read_table, table_path
from renown.sources.topic import FolderTopic

RUN_ID = 1


def load_lexicon_scorer(spark: SparkSession, sf_dir: str) -> LexiconScorer:
    """Load a scorer that uses the weights in the lexicon table."""
    return LexiconScorer(read_table(spark, sf_dir, "lexicon"))


def load_lexicon_tokenizer(spark: SparkSession, sf_dir: str) -> Tokenizer:
    """Load a tokenizer that uses the lexicon as its vocabulary."""
    return Tokenizer.from_table(read_table(spark, sf_dir, "lexicon"))


def load_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stop words from the lexicon table."""
    return get_stop_words(read_table(spark, sf_dir, "lexicon"))


def open_saved_topic(spark: SparkSession, sf_dir: str) -> FolderTopic:
    """Open the ``topic_records`` table as a source topic."""
    return FolderTopic(spark, table_path(sf_dir, "topic_records"))


def read_decoded_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and decode all records in the saved topic."""
    return decode_records(open_saved_topic(spark, sf_dir).read())


def create_scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in scratch space."""
    return FolderTopic(spark, scratch_path(spark, "topic"))


def create_scratch_store(spark: SparkSession, sf_dir: str) -> ProductStore:
    """Create a store in scratch space, seeded from the ``stored_comments`` table."""
    store = ProductStore(spark, scratch_path(spark, "store"))
    store.adopt(table_path(sf_dir, "stored_comments"))
    return store
