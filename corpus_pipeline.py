"""Pipeline that converts raw documents into packed training sequences.

Removes toxic documents, near duplicates and benchmark contamination, in that order, then packs the
remaining documents. Each stage's output is materialized as Parquet and read back as the next
stage's input. The filters preserve all input columns, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renown.llm.decontamination import Decontaminator
from renown.llm.packing import pack_documents
from renown.llm.queries import (
    read_corpus_table,
    read_documents,
    tokenizer_file,
    toxicity_model,
)
from renown.llm.simhash import drop_near_duplicates
from renown.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows flagged by a model trained on ``labels``. Uses only the text; keeps null texts."""
    return toxicity_model(spark, sf_dir, docs).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Rows with null text are kept."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the chunks into sequences. Null text yields only the EOS token."""
    return pack_documents(docs, tokenizer_file()).pieces


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
