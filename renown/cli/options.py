"""Command-line option groups and the helpers that build objects from their parsed values."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from renown.functions.markup import Selectors
from renown.models.classifier import TextClassifier
from renown.models.lexicon import LexiconScorer
from renown.models.network import OnnxScorer
from renown.models.scorer import Scorer
from renown.models.tokenizer import Tokenizer
from renown.operators.harvest import Quotas
from renown.operators.reviews import with_review_ids
from renown.plans.training import load_weight_scorer
from renown.schemas import TABLE_SCHEMAS
from renown.sources.review_csv import read_review_csv
from renown.sources.store import ProductStore
from renown.sources.tables import (
    BatchSize,
    create_products_df,
    read_table,
    ensure_scan_parallelism,
)
from renown.streaming.sinks import StreamSettings

AddOptions = Callable[[ArgumentParser], object]


def option(flag: str, description: str, **kwargs) -> AddOptions:
    """Return a function that adds a single argument to a parser."""
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def limit(text: str) -> int | None:
    """Parse a positive integer, or ``none`` for no limit."""
    if text == "none":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError("expected a positive number or 'none'")
    return int(text)


def _options_from_dataclass(
    settings_class: type, arg_type: Callable[[str], object]
) -> AddOptions:
    def add_options(parser: ArgumentParser) -> None:
        for field in fields(settings_class):
            flag = f"--{field.name.replace('_', '-')}"
            parser.add_argument(
                flag, type=arg_type, default=field.default, help="default: %(default)s"
            )

    return add_options


def build_settings(settings_class: type, options: Namespace):
    """Instantiate a dataclass from the options that match its field names."""
    return settings_class(
        **{f.name: getattr(options, f.name) for f in fields(settings_class)}
    )


tables = option("--tables", "folder of input tables", required=True)
optional_tables = option(
    "--tables", "folder of input tables, if the model needs the lexicon"
)
topic = option("--topic", "kafka://host:port/name, or a folder", required=True)
output = option("--output", "folder to write the result to", required=True)
model = option("--model", "folder to save the model to", required=True)
run_id = option(
    "--run-id", "number of this run; later runs are higher", type=int, required=True
)
optional_run_id = option("--run-id", "the one run to take; default all", type=int)
buckets = option(
    "--buckets", "folders to spread a new or compacted result over", type=limit
)
products = option(
    "--product", "a product to work on; repeatable; default all", action="append"
)
quotas = _options_from_dataclass(Quotas, limit)
selectors = _options_from_dataclass(Selectors, str)


def load_products(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Return the selected products as a DataFrame, or ``None`` for all products."""
    return (
        None if options.product is None else create_products_df(spark, options.product)
    )


def store(parser: ArgumentParser) -> None:
    """Add options for the result store's location and bucket count."""
    parser.add_argument("--store", required=True, help="folder of the result store")
    buckets(parser)


def open_store(spark: SparkSession, options: Namespace) -> ProductStore:
    """Open the result store."""
    return ProductStore(spark, options.store, options.buckets)


def open_populated_store(spark: SparkSession, options: Namespace) -> ProductStore:
    """Open the result store, or exit if it has no committed versions."""
    product_store = open_store(spark, options)
    if not product_store.versions.committed():
        raise SystemExit(f"There is no store at {options.store}")
    return product_store


def scorer(parser: ArgumentParser) -> None:
    """Add options that select the scoring model. Defaults to the lexicon weights."""
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument("--weights", help="score with the output of learn-weights")
    model_group.add_argument(
        "--classifier", help="score with the model of train or select-model"
    )
    model_group.add_argument("--network", help="score with an ONNX file")
    parser.add_argument(
        "--vocabulary", help="the network's tokens, one per line; default: lexicon"
    )


def load_scorer(spark: SparkSession, options: Namespace) -> Scorer:
    """Load the selected scoring model."""
    if options.weights:
        return load_weight_scorer(spark, options.weights)
    if options.classifier:
        return TextClassifier.load(spark, options.classifier)
    if options.network and options.vocabulary:
        return OnnxScorer(
            spark, options.network, Tokenizer.from_file(spark, options.vocabulary)
        )
    if not options.tables:
        raise SystemExit("This model needs the lexicon: give --tables")
    lexicon_df = read_table(spark, options.tables, "lexicon")
    if options.network:
        return OnnxScorer(spark, options.network, Tokenizer.from_table(lexicon_df))
    return LexiconScorer(lexicon_df)


def reviews(parser: ArgumentParser) -> None:
    """Add options for the location and format of the labelled reviews."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--reviews", help="Parquet table of labelled reviews")
    source_group.add_argument("--csv", help="CSV files of polarity, headline and text")
    parser.add_argument(
        "--header", action="store_true", help="the CSV files have a header"
    )
    parser.add_argument(
        "--crlf", action="store_true", help="the CSV lines end in CR LF"
    )


def load_reviews(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the labelled reviews from Parquet or CSV."""
    if options.reviews:
        reader = spark.read.schema(TABLE_SCHEMAS["labelled_reviews"])
        return ensure_scan_parallelism(reader.parquet(options.reviews))
    df = read_review_csv(
        spark, options.csv, options.header, "\r\n" if options.crlf else "\n"
    )
    return ensure_scan_parallelism(with_review_ids(df))


def add_stream_options(parser: ArgumentParser) -> None:
    """Add checkpoint, trigger interval, compaction and batch size options for streaming jobs."""
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    parser.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    parser.add_argument(
        "--compact-after",
        type=int,
        default=StreamSettings.compact_after,
        help="changes that a bucket of the result gathers before they are merged",
    )
    _options_from_dataclass(BatchSize, int)(parser)
