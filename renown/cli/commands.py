"""CLI subcommands. Each runs a job from its options and may return a DataFrame to display."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from renown.cli import options as opt
from renown.functions.markup import Selectors
from renown.models.classifier import DEFAULT_CLASSIFIER, CLASSIFIER_SPECS
from renown.operators.harvest import Quotas
from renown.operators.records import (
    DEFAULT_COMMENT_LIMIT,
    UNNAMED_PRODUCT,
    decode_records,
    get_comments_for_run,
    get_valid_comments,
)
from renown.operators.requests import REFRESH_INTERVAL
from renown.operators.terms import get_stop_words
from renown.plans import training
from renown.plans.catalog import ListingTable, build_catalog
from renown.plans.collect import (
    SavedResponses,
    collect_and_publish,
    get_fetch_failure_table,
)
from renown.plans.dashboard import (
    Dashboard,
    build_dashboard,
    get_product_page,
    update_dashboard,
)
from renown.plans.history import VerdictHistory
from renown.plans.refresh import refresh_store, rescore_store
from renown.plans.service import ReputationService
from renown.queries.index import get_all_queries
from renown.sources.tables import BatchSize, read_table, stream_table, table_path
from renown.sources.topic import open_topic
from renown.streaming import comments as live_comments
from renown.streaming import reports as live_reports
from renown.streaming.sinks import StreamSettings

Command = Callable[[SparkSession, Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Command, tuple[opt.AddOptions, ...]]] = {}

_PAGE_ROWS = 1_000
_SERVICE_OPTIONS = (
    opt.tables,
    opt.topic,
    opt.store,
    opt.scorer,
    opt.quotas,
    opt.option(
        "--budget",
        "comments to score per product",
        type=opt.limit,
        default=DEFAULT_COMMENT_LIMIT,
    ),
)


def _register_command(
    name: str, *option_groups: opt.AddOptions
) -> Callable[[Command], Command]:
    def register(run: Command) -> Command:
        COMMANDS[name] = run, option_groups
        return run

    return register


def _build_service(spark: SparkSession, options: Namespace) -> ReputationService:
    return ReputationService(
        SavedResponses.in_folder(spark, options.tables),
        open_topic(spark, options.topic),
        opt.open_store(spark, options),
        opt.load_scorer(spark, options),
        opt.build_settings(Quotas, options),
        options.budget,
    )


def _read_topic_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return open_topic(spark, options.topic).read_stream(
        opt.build_settings(BatchSize, options)
    )


def _read_table_stream(
    spark: SparkSession, options: Namespace, table_name: str
) -> DataFrame:
    return stream_table(
        spark, options.tables, table_name, opt.build_settings(BatchSize, options)
    )


def _get_stream_output(options: Namespace) -> tuple[str, StreamSettings]:
    return options.output, opt.build_settings(StreamSettings, options)


@_register_command(
    "query",
    opt.option(
        "name", "one of: %(choices)s", choices=sorted(get_all_queries()), metavar="name"
    ),
    opt.tables,
    opt.option(
        "--output", "new folder to write the result to; default: show its first rows"
    ),
)
def _run_query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a predefined query against a folder of tables."""
    result_df = get_all_queries()[options.name](spark, options.tables)
    return result_df.write.parquet(options.output) if options.output else result_df


@_register_command("catalog", opt.tables, opt.output, opt.selectors)
def _build_catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the product catalog from saved shop pages."""
    pages_df = read_table(spark, options.tables, "catalog_pages", spread=True)
    urls_df = read_table(spark, options.tables, "category_urls")
    return build_catalog(
        pages_df, urls_df, options.output, opt.build_settings(Selectors, options)
    )


@_register_command("merge-listings", opt.tables, opt.output, opt.buckets, opt.selectors)
def _merge_listings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a batch of saved shop pages into the listing history."""
    listing_table = ListingTable(spark, options.output, buckets=options.buckets)
    pages_df = read_table(spark, options.tables, "catalog_pages", spread=True)
    listing_table.merge(pages_df, opt.build_settings(Selectors, options))
    return listing_table.read()


@_register_command(
    "collect",
    opt.tables,
    opt.topic,
    opt.run_id,
    opt.products,
    opt.quotas,
    opt.option("--problems", "folder to list unusable searches and pages in"),
)
def _collect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Collect comments within the quotas and publish them to the topic."""
    return collect_and_publish(
        SavedResponses.in_folder(spark, options.tables),
        open_topic(spark, options.topic),
        options.run_id,
        opt.load_products(spark, options),
        opt.build_settings(Quotas, options),
        get_fetch_failure_table(spark, options.problems) if options.problems else None,
    )


@_register_command(
    "refresh",
    opt.topic,
    opt.store,
    opt.scorer,
    opt.optional_tables,
    opt.products,
    opt.option(
        "--unnamed-product", "name for records without one", default=UNNAMED_PRODUCT
    ),
    opt.option(
        "--budget", "comments to score per product; default all", type=opt.limit
    ),
)
def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score each product's latest run on the topic and replace its stored result."""
    return refresh_store(
        open_topic(spark, options.topic),
        opt.open_store(spark, options),
        opt.load_scorer(spark, options),
        opt.load_products(spark, options),
        options.unnamed_product,
        options.budget,
    )


@_register_command("serve-requests", *_SERVICE_OPTIONS, opt.run_id)
def _serve_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Collect, score and store comments for every requested product that has no result yet."""
    requests_df = read_table(spark, options.tables, "product_requests")
    return _build_service(spark, options).serve_requests(requests_df, options.run_id)


@_register_command(
    "refresh-due",
    *_SERVICE_OPTIONS,
    opt.option(
        "--as-of", "ISO time, UTC if no zone; default now", type=datetime.fromisoformat
    ),
    opt.option(
        "--days", "days between refreshes", type=float, default=REFRESH_INTERVAL.days
    ),
)
def _refresh_due(spark: SparkSession, options: Namespace) -> DataFrame:
    """Collect and score comments for products due for a refresh and replace their results."""
    requests_df = read_table(spark, options.tables, "product_requests")
    as_of = options.as_of or datetime.now(timezone.utc)
    return _build_service(spark, options).refresh_due(
        requests_df, as_of, timedelta(days=options.days)
    )


@_register_command("import-store", opt.tables, opt.store)
def _import_store(spark: SparkSession, options: Namespace) -> None:
    """Initialize a store from the stored comments table. Rows are migrated as buckets change."""
    opt.open_store(spark, options).adopt(table_path(options.tables, "stored_comments"))


@_register_command("rescore", opt.store, opt.scorer, opt.optional_tables)
def _rescore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rescore all stored comments and report what changed."""
    return rescore_store(
        opt.open_populated_store(spark, options), opt.load_scorer(spark, options)
    )


@_register_command("compact", opt.store)
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact store buckets that have pending changes, so reads need only a plain scan."""
    opt.open_populated_store(spark, options).compact()


@_register_command("inventory", opt.store, opt.products)
def _list_inventory(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a store's products with their row counts and data files."""
    return opt.open_populated_store(spark, options).inventory(
        opt.load_products(spark, options)
    )


@_register_command("dashboard", opt.tables, opt.store, opt.output, opt.products)
def _build_dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the five dashboard tables for all stored products, or update selected products."""
    lookup_dfs = [
        read_table(spark, options.tables, name) for name in ("countries", "lexicon")
    ]
    store = opt.open_populated_store(spark, options)
    products_df = opt.load_products(spark, options)
    if products_df is None:
        num_buckets = options.buckets or store.layout().buckets
        reread = not store.pending_changes()
        return build_dashboard(
            store.read(), *lookup_dfs, options.output, num_buckets, reread
        ).summary()
    update_dashboard(store, products_df, *lookup_dfs, options.output)
    return Dashboard.read(spark, options.output, *options.product).summary()


@_register_command(
    "show",
    opt.option("product", "the product's exact name"),
    opt.option(
        "--dashboard", "folder that the dashboard was written to", required=True
    ),
    opt.option("--country", "country of the donut; default: the product's first"),
)
def _show(spark: SparkSession, options: Namespace) -> None:
    """Show one product's totals, countries, donut chart, map and word cloud."""
    page_df = get_product_page(
        spark, options.dashboard, options.product, options.country
    )
    page_df.orderBy(page_df.panel.desc(), "place", "item").show(_PAGE_ROWS, truncate=60)


@_register_command(
    "history", opt.topic, opt.tables, opt.scorer, opt.output, opt.optional_run_id
)
def _update_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the topic's runs to the per-country sentiment history."""
    topic = open_topic(spark, options.topic)
    history = VerdictHistory(spark, options.output)
    if options.run_id is None:
        comments_df = get_valid_comments(decode_records(topic.read()))
    else:
        comments_df = get_comments_for_run(
            topic.read_run(options.run_id), options.run_id
        )
    scored_df = opt.load_scorer(spark, options).score(comments_df)
    history.add(scored_df, read_table(spark, options.tables, "countries"))
    return history.periods()


@_register_command(
    "train",
    opt.reviews,
    opt.model,
    opt.option(
        "--recipe",
        "kind of classifier",
        choices=list(CLASSIFIER_SPECS),
        default=DEFAULT_CLASSIFIER,
    ),
)
def _train(spark: SparkSession, options: Namespace) -> None:
    """Train a text classifier, report its evaluation metrics and save it."""
    training.train_classifier(
        opt.load_reviews(spark, options), options.model, options.recipe
    )


@_register_command("select-model", opt.reviews, opt.model)
def _select_model(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare classifier types on held-out reviews and save the best model."""
    return training.select_classifier(opt.load_reviews(spark, options), options.model)


@_register_command("learn-weights", opt.reviews, opt.tables, opt.output)
def _learn_weights(spark: SparkSession, options: Namespace) -> DataFrame:
    """Learn new weights for the lexicon's words."""
    lexicon_df = read_table(spark, options.tables, "lexicon")
    return training.learn_weights(
        opt.load_reviews(spark, options), lexicon_df, options.output
    )


@_register_command("stream-pages", opt.tables, opt.output, opt.add_stream_options)
def _stream_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a comments table as fetched pages arrive."""
    pages_df = _read_table_stream(spark, options, "comment_pages")
    return live_comments.ingest_pages(pages_df, *_get_stream_output(options)).finish()


@_register_command(
    "stream-scores",
    opt.topic,
    opt.scorer,
    opt.optional_tables,
    opt.output,
    opt.add_stream_options,
)
def _stream_scores(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score each new record and append it to a folder."""
    records_df = _read_topic_stream(spark, options)
    scorer = opt.load_scorer(spark, options)
    return live_comments.score_records(
        records_df, scorer, *_get_stream_output(options)
    ).finish()


@_register_command("stream-unique", opt.topic, opt.output, opt.add_stream_options)
def _stream_unique(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate published comments and append them to a folder."""
    records_df = _read_topic_stream(spark, options)
    return live_comments.drop_redeliveries(
        records_df, *_get_stream_output(options)
    ).finish()


@_register_command(
    "stream-store",
    opt.topic,
    opt.store,
    opt.scorer,
    opt.optional_tables,
    opt.add_stream_options,
)
def _stream_store(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update the store from the topic stream."""
    return live_comments.start_store_refresh(
        _read_topic_stream(spark, options),
        opt.open_store(spark, options),
        opt.load_scorer(spark, options),
        opt.build_settings(StreamSettings, options),
    ).finish()


@_register_command(
    "stream-markers",
    opt.topic,
    opt.scorer,
    opt.tables,
    opt.output,
    opt.add_stream_options,
)
def _stream_markers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update counts and overall sentiment per product, run and country."""
    records_df = _read_topic_stream(spark, options)
    scorer = opt.load_scorer(spark, options)
    countries_df = read_table(spark, options.tables, "countries")
    return live_reports.start_country_sentiment_stream(
        records_df, scorer, countries_df, *_get_stream_output(options)
    ).finish()


@_register_command(
    "stream-days",
    opt.topic,
    opt.scorer,
    opt.optional_tables,
    opt.output,
    opt.add_stream_options,
)
def _stream_days(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update each product's sentiment by publication date."""
    records_df = _read_topic_stream(spark, options)
    scorer = opt.load_scorer(spark, options)
    return live_reports.start_daily_sentiment_stream(
        records_df, scorer, *_get_stream_output(options)
    ).finish()


@_register_command(
    "stream-terms", opt.topic, opt.tables, opt.output, opt.add_stream_options
)
def _stream_terms(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update each product's word counts."""
    records_df = _read_topic_stream(spark, options)
    stop_words = get_stop_words(read_table(spark, options.tables, "lexicon"))
    return live_reports.start_word_cloud_stream(
        records_df, stop_words, *_get_stream_output(options)
    ).finish()


@_register_command(
    "stream-orders", opt.tables, opt.store, opt.output, opt.add_stream_options
)
def _stream_orders(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert incoming requests into one collection order per product with no stored result."""
    requests_df = _read_table_stream(spark, options, "product_requests")
    stored_products = opt.open_store(spark, options).products
    return live_reports.start_collection_order_stream(
        requests_df, stored_products, *_get_stream_output(options)
    ).finish()
