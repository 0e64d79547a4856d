"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from renown.llm import queries
from renown.llm.chat import format_conversations
from renown.llm.packing import pack_documents
from renown.llm.reply_trees import turns_as_replies
from renown.llm.url_filter import classify_urls
from renown.session import build_session


def classify_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the URL rules table."""
    pages = queries.read_corpus_table(spark, folder, "pages")
    return classify_urls(pages, queries.read_corpus_table(spark, folder, "url_rules"))


def build_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack the token ids into sequences of 1,024."""
    documents = queries.read_documents(spark, folder)
    return pack_documents(documents, queries.tokenizer_file()).sequences()


def build_training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation, or the best path through each reply tree, as text and a loss mask."""
    messages = queries.read_corpus_table(spark, folder, "conversations")
    return format_conversations(
        messages if "parent_id" in messages.columns else turns_as_replies(messages)
    )


JOBS = {
    "toxicity": queries.toxicity_scores,
    "urls": classify_page_urls,
    "fluency": queries.backoff_scores,
    "licences": queries.licence_findings,
    "duplicates": queries.simhash_groups,
    "pack": build_training_sequences,
    "contamination": queries.benchmark_copies,
    "neighbours": queries.embedding_neighbours,
    "page-text": queries.page_texts,
    "chat": build_training_conversations,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line. Fails if the output path already exists."""
    parser = ArgumentParser(prog="python -m renown.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"renown {args.job}")
    JOBS[args.job](spark, args.tables).write.parquet(args.output)
