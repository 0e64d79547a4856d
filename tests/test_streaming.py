"""Check that streaming jobs match batch results across arrival orders, batch sizes and restarts."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from renown.models.lexicon import MAX_INLINE_WEIGHTS, LexiconScorer
from renown.plans.collect import publish
from renown.queries import streams_sql
from renown.queries.inputs import (
    load_lexicon_scorer,
    load_stop_words,
    create_scratch_store,
    create_scratch_topic,
)
from renown.queries.shared_sql import PUBLISHED_ON
from renown.queries.topic_sql import DECODE_RECORDS
from renown.sources.tables import BatchSize, read_table, stream_table, table_path
from renown.sources.versioned import VersionedTable
from renown.streaming import comments, reports
from renown.streaming.sinks import StreamingJob, StreamSettings
from renown.streaming.tables import open_term_count_table, open_daily_reject_table
from tests.support import assert_matches_sql, assert_rows_equal, make_table

INVALID_RECORDS_SQL = (
    f"SELECT partition_no, record_offset FROM ({DECODE_RECORDS}) WHERE NOT is_valid"
)


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    """Replay a table through a streaming job as three shuffled files, restarting the job twice.

    The first upsert commits and then raises, forcing its micro-batch to be retried. The
    final restart has no new input.
    """
    original_upsert = VersionedTable.upsert
    pending_failures = [RuntimeError("stopped")]

    def upsert_then_fail_once(table, rows):
        original_upsert(table, rows)
        if pending_failures:
            raise pending_failures.pop()

    monkeypatch.setattr(VersionedTable, "upsert", upsert_then_fail_once)

    def replay_table(table_name: str, start_job: Callable[..., StreamingJob]):
        table = pq.read_table(table_path(odd_dir, table_name))
        row_order = Random(3).sample(range(len(table)), len(table))
        input_dir = Path(table_path(str(tmp_path), table_name))
        input_dir.mkdir()
        settings = StreamSettings(str(tmp_path / "checkpoint"), compact_after=3)
        for parts in ([0], [1, 2], []):
            for part in parts:
                pq.write_table(
                    table.take(row_order[part::3]), input_dir / f"{part}.parquet"
                )
            stream_df = stream_table(
                spark, str(tmp_path), table_name, BatchSize(files_per_batch=1)
            )
            try:
                result_df = start_job(
                    stream_df, str(tmp_path / "out"), settings
                ).finish()
            except StreamingQueryException as error:
                assert parts == [0] and "stopped" in str(error)
        return result_df

    return replay_table


def test_page_ingestion_matches_batch(replay, odd_dir):
    result_df = replay("comment_pages", comments.ingest_pages)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_COMMENT_INGEST)


def test_scoring_matches_batch(spark, replay, odd_dir, tmp_path):
    scorer = load_lexicon_scorer(spark, odd_dir)
    result_df = replay(
        "topic_records", lambda df, *args: comments.score_records(df, scorer, *args)
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_SCORING)
    rejected_df = spark.read.parquet(str(tmp_path / "out")).filter("not is_valid")
    assert_matches_sql(
        rejected_df.select("partition_no", "record_offset"),
        odd_dir,
        INVALID_RECORDS_SQL,
    )


def test_scoring_matches_batch_when_weights_exceed_inline_limit(spark, replay, odd_dir):
    unused_df = spark.range(MAX_INLINE_WEIGHTS + 1).selectExpr("'unused' || id", "1")
    weights_df = (
        read_table(spark, odd_dir, "lexicon").select("token", "weight").union(unused_df)
    )
    scorer = LexiconScorer(weights_df)
    result_df = replay(
        "topic_records", lambda df, *args: comments.score_records(df, scorer, *args)
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_SCORING)


def test_backlog_is_processed_in_multiple_micro_batches(spark, odd_dir, tmp_path):
    topic = create_scratch_topic(spark)
    stored_df = read_table(spark, odd_dir, "stored_comments")
    publish(stored_df.repartition(5), topic, run_id=1)
    records_df = topic.read_stream(BatchSize(files_per_batch=2))
    job = comments.drop_redeliveries(
        records_df, f"{tmp_path}/out", StreamSettings(f"{tmp_path}/at")
    )
    columns = stored_df.columns[:-1]
    assert_rows_equal(
        job.finish().select(*columns), stored_df.select(*columns).collect()
    )
    assert (
        sum(progress.numInputRows > 0 for progress in job.queries[0].recentProgress)
        == 3
    )


def test_redelivery_deduplication_matches_batch(replay, odd_dir):
    result_df = replay("topic_records", comments.drop_redeliveries)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_DROP_REDELIVERIES)


def test_store_refresh_matches_batch_and_allows_later_replace(spark, replay, odd_dir):
    store = create_scratch_store(spark, odd_dir)
    scorer = load_lexicon_scorer(spark, odd_dir)
    result_df = replay(
        "topic_records",
        lambda df, _, settings: comments.start_store_refresh(
            df, store, scorer, settings
        ),
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_STORE_REFRESH)
    rejected_df = store.rejects.read().select("partition_no", "record_offset")
    assert_matches_sql(rejected_df, odd_dir, INVALID_RECORDS_SQL)

    replacement_rows = [("kettle", 0, "replaced after the stream", None, None, 1)]
    store.replace(make_table(spark, "stored_comments", replacement_rows))
    assert_rows_equal(store.read("kettle"), replacement_rows)


def test_country_sentiment_matches_batch(spark, replay, odd_dir):
    inputs = load_lexicon_scorer(spark, odd_dir), read_table(
        spark, odd_dir, "countries"
    )
    result_df = replay(
        "topic_records",
        lambda df, *args: reports.start_country_sentiment_stream(df, *inputs, *args),
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_COUNTRY_REPUTATION)


def test_daily_sentiment_matches_batch(spark, replay, odd_dir, tmp_path):
    scorer = load_lexicon_scorer(spark, odd_dir)
    result_df = replay(
        "topic_records",
        lambda df, *args: reports.start_daily_sentiment_stream(df, scorer, *args),
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_DAILY_SENTIMENT)
    rejected_df = open_daily_reject_table(spark, str(tmp_path / "out")).read()
    rejected_sql = f"{INVALID_RECORDS_SQL} OR {PUBLISHED_ON} IS NULL"
    assert_matches_sql(
        rejected_df.select("partition_no", "record_offset"), odd_dir, rejected_sql
    )


def test_word_cloud_matches_batch(spark, replay, odd_dir):
    stop_words = load_stop_words(spark, odd_dir)
    result_df = replay(
        "topic_records",
        lambda df, *args: reports.start_word_cloud_stream(df, stop_words, *args),
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_TOP_TERMS)


def test_collection_orders_match_batch(spark, replay, odd_dir):
    stored_products = create_scratch_store(spark, odd_dir).products
    result_df = replay(
        "product_requests",
        lambda df, *args: reports.start_collection_order_stream(
            df, stored_products, *args
        ),
    )
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_REQUEST_TRIGGERS)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_table_updates_are_visible_while_job_is_running(spark, odd_dir, tmp_path):
    topic = create_scratch_topic(spark)
    path = str(tmp_path / "terms")

    def publish_comment(seq: int, text: str) -> None:
        comment = ("p", seq, text, None, None, None)
        publish(make_table(spark, "stored_comments", [comment]), topic, run_id=1)

    publish_comment(0, "phones")
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="200 milliseconds")
    stop_words = load_stop_words(spark, odd_dir)
    job = reports.start_word_cloud_stream(
        topic.read_stream(), stop_words, path, settings
    )
    try:
        job.queries[0].processAllAvailable()
        assert_rows_equal(
            open_term_count_table(spark, path).read(), [("p", "phone", "phones", 1)]
        )
        publish_comment(1, "Phone")
        job.queries[0].processAllAvailable()
        assert_rows_equal(
            open_term_count_table(spark, path).read(), [("p", "phone", "phone", 2)]
        )
    finally:
        job.stop()
