"""Collection job that extracts comments from saved responses and publishes them to the topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from renown.operators.harvest import (
    DEFAULT_QUOTAS,
    Quotas,
    collect_comments,
    find_fetch_failures,
    get_known_country_hits,
)
from renown.operators.records import (
    encode_records,
    deduplicate_comments,
    get_comments_for_run,
)
from renown.operators.requests import filter_by_products
from renown.operators.responses import (
    current_pages,
    get_latest_searches,
    filter_fetches_by_hits,
)
from renown.plans.parallel import run_concurrently
from renown.sources.scratch import materialize
from renown.sources.tables import read_table
from renown.sources.topic import Topic
from renown.sources.versioned import VersionedTable

FETCH_FAILURE_SCHEMA = (
    "problem string, product string, country string, video_id string, page_no int"
)


@dataclass(frozen=True)
class SavedResponses:
    """Inputs to the collection job: saved search responses, saved comment pages and countries."""

    search_responses: DataFrame
    comment_pages: DataFrame
    countries: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> SavedResponses:
        """Read the three input tables from ``input_dir``."""
        return cls(
            read_table(spark, input_dir, "search_responses", spread=True),
            read_table(spark, input_dir, "comment_pages", spread=True),
            read_table(spark, input_dir, "countries"),
        )


def get_fetch_failure_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table where the collection job records unusable searches and pages."""
    return VersionedTable(spark, path, FETCH_FAILURE_SCHEMA)


def publish(comments: DataFrame, topic: Topic, run_id: int) -> None:
    """Append a run's comments to the topic, skipping any published by an earlier attempt."""
    published = (
        get_comments_for_run(topic.read_run(run_id), run_id)
        .select("product", "seq")
        .distinct()
    )
    topic.append(
        encode_records(
            comments.join(published, published.columns, "left_anti"), run_id
        ),
        run_id,
    )


def _materialize_searches_and_page_sizes(
    inputs: SavedResponses, products: DataFrame | None
) -> list[DataFrame]:
    """Parse and materialize both inputs, concurrently unless the searches filter the pages."""

    def materialize_searches() -> DataFrame:
        responses = filter_by_products(inputs.search_responses, products)
        return materialize(get_latest_searches(responses), "searches")

    def materialize_page_sizes(fetches: DataFrame = inputs.comment_pages) -> DataFrame:
        return materialize(
            current_pages(fetches).drop("comments", "next_token"), "page-sizes"
        )

    if products is None:
        return run_concurrently(
            inputs.countries.sparkSession, materialize_searches, materialize_page_sizes
        )
    searches = materialize_searches()
    hits = get_known_country_hits(searches, inputs.countries)
    return [
        searches,
        materialize_page_sizes(filter_fetches_by_hits(hits, inputs.comment_pages)),
    ]


def collect_and_publish(
    inputs: SavedResponses,
    topic: Topic,
    run_id: int,
    products: DataFrame | None = None,
    quotas: Quotas = DEFAULT_QUOTAS,
    problems: VersionedTable | None = None,
) -> DataFrame:
    """Collect and publish comments for ``products`` (default: all), then read them from the topic.

    Malformed responses and disabled videos do not fail the job; they are recorded in ``problems``.
    """
    searches, pages = _materialize_searches_and_page_sizes(inputs, products)
    hits = get_known_country_hits(searches, inputs.countries)

    def publish_comments() -> None:
        publish(
            collect_comments(hits, pages, inputs.comment_pages, quotas), topic, run_id
        )

    steps = [publish_comments]
    if problems is not None:
        steps.append(lambda: problems.overwrite(find_fetch_failures(searches, pages)))
    run_concurrently(searches.sparkSession, *steps)
    return deduplicate_comments(
        filter_by_products(
            get_comments_for_run(topic.read_run(run_id), run_id), products
        )
    )
