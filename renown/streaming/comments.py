"""Streaming jobs that ingest comments from fetched pages and process comments from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from renown.models.scorer import Scorer
from renown.operators.records import (
    COMMENT_KEY,
    CONTENT_COLUMNS,
    RECORD_ID_COLUMNS,
    content_digest,
    decode_records,
    deduplicate_comments,
    get_rejected_records,
    get_valid_comments,
    clear_valid_raw_bytes,
)
from renown.operators.responses import FETCH_ORDER, current_pages, explode_page_comments
from renown.sources.store import ProductStore
from renown.streaming.sinks import (
    StreamingJob,
    StreamSettings,
    append_to_folder,
    for_each_batch,
    kept,
    upsert_batch,
    upsert_into_table,
)
from renown.streaming.tables import open_page_table


def ingest_pages(
    fetches: DataFrame, path: str, settings: StreamSettings
) -> StreamingJob:
    """Upsert fetched pages into a comment table as they arrive.

    Comments are stored per page, and the latest fetch is kept regardless of arrival order.
    A shorter or failed fetch therefore removes any comments it does not contain.
    """
    table = open_page_table(fetches.sparkSession, path)
    job = upsert_into_table(fetches, table, settings, "pages", prepare=current_pages)
    return StreamingJob(
        job.queries, lambda: explode_page_comments(table.read().drop(*FETCH_ORDER))
    )


def score_records(
    records: DataFrame, scorer: Scorer, path: str, settings: StreamSettings
) -> StreamingJob:
    """Decode and score new records, appending valid ones to ``<path>/is_valid=true``.

    Invalid records go to ``<path>/is_valid=false`` with their raw bytes, in the same commit.
    """
    columns = [*RECORD_ID_COLUMNS, *COMMENT_KEY, *CONTENT_COLUMNS, "sentiment"]
    scored_df = scorer.score(clear_valid_raw_bytes(decode_records(records)))
    output_df = scored_df.select(*columns, "record_key", "record_value", "is_valid")
    job = append_to_folder(output_df, path, settings, "scores", "is_valid")
    return StreamingJob(
        job.queries, lambda: job.read().filter("is_valid").select(*columns)
    )


def drop_redeliveries(
    records: DataFrame, path: str, settings: StreamSettings
) -> StreamingJob:
    """Append deduplicated comments to ``path``, dropping duplicates however late they arrive.

    The state store holds a content digest instead of the full text.
    """
    comments = get_valid_comments(decode_records(records)).select(
        *COMMENT_KEY, *CONTENT_COLUMNS
    )
    deduplicated_df = (
        comments.withColumn("digest", content_digest())
        .dropDuplicates([*COMMENT_KEY, "digest"])
        .drop("digest")
    )
    return append_to_folder(deduplicated_df, path, settings, "first-deliveries")


def start_store_refresh(
    records: DataFrame, store: ProductStore, scorer: Scorer, settings: StreamSettings
) -> StreamingJob:
    """Stream records into the store, replacing a product's result as a newer run arrives.

    Each micro-batch writes only its own comments. The store resolves the latest run and
    deduplicates on read, so a run can span batches and late records from older runs are ignored.
    """

    def write_batch(batch: DataFrame) -> None:
        with kept(clear_valid_raw_bytes(decode_records(batch))) as decoded_df:
            upsert_batch(store.rejects, get_rejected_records(decoded_df), settings)
            upsert_batch(
                store,
                scorer.score(deduplicate_comments(get_valid_comments(decoded_df))),
                settings,
            )

    return StreamingJob(
        (for_each_batch(records, write_batch, settings, "store"),), store.read
    )
