"""Tests that retrying a task after a partial failure neither loses nor duplicates rows."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame

from renown.operators.records import get_comments_for_run
from renown.plans.collect import publish
from renown.queries.inputs import create_scratch_topic
from renown.sources.store import ProductStore
from renown.sources.tables import read_table
from tests.support import assert_rows_equal


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_publish_writes_rows_exactly_once_on_task_retry(spark, odd_dir):
    comments_df = read_table(spark, odd_dir, "stored_comments", spread=True)
    topic = create_scratch_topic(spark)
    publish(fail_first_task_attempt(comments_df), topic, run_id=1)
    published_df = get_comments_for_run(topic.read(), 1)
    assert_rows_equal(
        published_df.select(*comments_df.columns[:-1]),
        [row[:-1] for row in comments_df.collect()],
    )
    assert (
        published_df.select("partition_no", "record_offset").distinct().count()
        == comments_df.count()
    )


def test_store_replace_writes_rows_exactly_once_on_task_retry(spark, odd_dir, tmp_path):
    comments_df = read_table(spark, odd_dir, "stored_comments", spread=True)
    store = ProductStore(spark, str(tmp_path))
    store.replace(fail_first_task_attempt(comments_df))
    assert_rows_equal(store.read(), comments_df.collect())
