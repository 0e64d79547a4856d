"""Tests that word cloud and dashboard disk usage stays close to the input and output size."""

from __future__ import annotations

import re
from random import Random
from typing import NamedTuple

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
)

from renown.operators.records import encode_records
from renown.operators.terms import CLOUD_SIZE, find_collocations, build_word_cloud
from renown.plans.dashboard import build_dashboard, get_product_page, update_dashboard
from renown.plans.refresh import refresh_store
from renown.queries.dashboard import dashboard_build, term_collocations, top_terms
from renown.queries.inputs import load_lexicon_scorer, load_stop_words
from renown.sources.scratch import materialize
from renown.sources.store import ProductStore
from renown.sources.tables import read_table, table_path
from renown.sources.topic import FolderTopic
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_table,
    override_session_settings,
)

PRODUCTS = ("kettle", "lamp", "tent")
NUM_COMMENTS = 3_000
NUM_PAIRS = 39 * NUM_COMMENTS


class WriteMetrics(NamedTuple):
    plan: str
    rows: int


@pytest.fixture
def writes(monkeypatch) -> list[WriteMetrics]:
    """Record the plan and row count of every Parquet write, including scratch tables."""
    metrics = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        original_write(writer, path)
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        metrics.append(
            WriteMetrics(plan, ds.dataset(path.removeprefix("file:")).count_rows())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return metrics


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(node.plan())
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    if node_type == "ShuffleExchangeExec":
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()
    return child_total


@pytest.fixture
def shuffles(monkeypatch) -> list[int]:
    """Record the number of rows shuffled for each Parquet write."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        original_write(writer, path)
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        row_counts.append(count_shuffled_rows(execution.executedPlan()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return row_counts


@pytest.fixture
def all_large(spark, monkeypatch):
    """Lower the size limits so no product fits in one task and terms are too large to broadcast."""
    monkeypatch.setattr("renown.operators.terms.WHOLE_PRODUCT_BYTES", 0)
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ):
        yield


@pytest.fixture
def comments(spark):
    """Generate synthetic comments with one common phrase followed by rarely repeated bigrams."""
    rng = Random(3)
    words = [f"w{i}" for i in range(2_000)]
    texts = [
        " ".join(["long life the", *rng.sample(words, 40)]) for _ in range(NUM_COMMENTS)
    ]
    rows = [
        (PRODUCTS[seq % 3], seq, text, "Japan", None, 1)
        for seq, text in enumerate(texts)
    ]
    return make_table(spark, "stored_comments", rows)


@pytest.fixture
def lookups(spark, odd_dir):
    return [read_table(spark, odd_dir, name) for name in ("countries", "lexicon")]


def test_update_filters_products_without_sort_merge_join(
    spark, odd_dir, comments, lookups, writes, tmp_path
):
    store = ProductStore(spark, str(tmp_path / "store"), 1)
    path = str(tmp_path / "dashboard")
    store.overwrite(comments)
    build_dashboard(comments, *lookups, path, buckets=1)
    records_df = encode_records(comments.filter("product != 'tent'"), run_id=2)
    offset_columns = {
        "partition_no": lit(0),
        "record_offset": monotonically_increasing_id(),
    }
    records_df.withColumns(offset_columns).write.parquet(str(tmp_path / "topic"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    writes.clear()
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ):
        changed_df = refresh_store(topic, store, load_lexicon_scorer(spark, odd_dir))
        updated = update_dashboard(
            store, changed_df.filter("product != 'tent'"), *lookups, path
        )
    assert not any("SortMergeJoin" in write.plan for write in writes)
    assert max(write.rows for write in writes) <= NUM_COMMENTS
    summary_df = updated.summary().select("product", "total", "top_term", "term_rows")
    assert_rows_equal(
        summary_df, [(product, 1_000, "long life", CLOUD_SIZE) for product in PRODUCTS]
    )


def test_product_page_does_not_materialize_bigrams(
    spark, comments, lookups, writes, tmp_path
):
    build_dashboard(comments, *lookups, str(tmp_path))
    top_term_df = get_product_page(spark, str(tmp_path), "lamp").filter(
        "panel = 'cloud' AND place = 1"
    )
    assert_rows_equal(top_term_df.select("item", "amount"), [("long life", 1_000)])
    assert max(write.rows for write in writes) <= NUM_COMMENTS


def test_build_materializes_bigrams_only_for_large_products(
    comments, lookups, writes, tmp_path, monkeypatch
):
    monkeypatch.setattr("renown.operators.terms.WHOLE_PRODUCT_BYTES", 300_000)
    large_product_df = comments.withColumns(
        {"product": lit("fan"), "text": lit("cool air the " * 10)}
    )
    dashboard = build_dashboard(
        comments.union(large_product_df), *lookups, str(tmp_path)
    )
    expected = [("fan", "cool air"), *[(product, "long life") for product in PRODUCTS]]
    assert_rows_equal(dashboard.summary().select("product", "top_term"), expected)
    assert sum(write.rows for write in writes) < 3 * NUM_COMMENTS


def test_word_cloud_shuffles_once_into_bounded_partitions(
    spark, odd_dir, comments, monkeypatch
):
    monkeypatch.setattr("renown.operators.terms.TASK_BYTES", 64 << 10)
    cloud_df = build_word_cloud(comments, load_stop_words(spark, odd_dir))
    assert get_executed_plan(cloud_df).count("Exchange") == 1
    assert cloud_df.rdd.getNumPartitions() > 10
    assert cloud_df.count() == len(PRODUCTS) * CLOUD_SIZE


def test_finds_collocations_without_shuffling_bigrams(spark, odd_dir, comments, writes):
    phrases_df = find_collocations(
        comments, load_stop_words(spark, odd_dir), threshold=50
    ).drop("score")
    assert_rows_equal(
        phrases_df, [(product, "long life", 1_000) for product in PRODUCTS]
    )
    assert max(write.rows for write in writes) <= NUM_COMMENTS
    assert get_executed_plan(phrases_df).count("Exchange") == 1


def test_large_product_page_avoids_per_bigram_shuffle(
    spark, comments, lookups, all_large, shuffles, tmp_path
):
    build_dashboard(comments, *lookups, str(tmp_path))
    top_term_df = get_product_page(spark, str(tmp_path), "lamp").filter(
        "panel = 'cloud' AND place = 1"
    )
    assert_rows_equal(top_term_df.select("item", "amount"), [("long life", 1_000)])
    assert NUM_COMMENTS <= sum(shuffles) < NUM_PAIRS / 3


def test_bigram_aggregation_partitions_scale_with_text_size(
    comments, lookups, all_large, writes, tmp_path, monkeypatch
):
    monkeypatch.setattr("renown.operators.terms.TASK_BYTES", 64 << 10)
    dashboard = build_dashboard(comments, *lookups, str(tmp_path))
    expected = [(product, "long life") for product in PRODUCTS]
    assert_rows_equal(dashboard.summary().select("product", "top_term"), expected)
    aggregation_plan = next(write.plan for write in writes if "next_stem" in write.plan)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", aggregation_plan
    )
    assert min(map(int, partition_counts)) > 10


def test_split_word_cloud_matches_unsplit_without_per_bigram_shuffle(
    spark, odd_dir, comments, all_large, shuffles, monkeypatch
):
    stop_words = load_stop_words(spark, odd_dir)
    split_cloud_df = materialize(build_word_cloud(comments, stop_words))
    assert NUM_COMMENTS <= sum(shuffles) < NUM_PAIRS / 3
    monkeypatch.setattr("renown.operators.terms.WHOLE_PRODUCT_BYTES", 1 << 30)
    assert_rows_equal(split_cloud_df, build_word_cloud(comments, stop_words).collect())


def test_only_candidate_collocations_are_joined_with_all_terms(
    spark, odd_dir, comments, all_large
):
    phrases_df = find_collocations(
        comments, load_stop_words(spark, odd_dir), threshold=50
    ).drop("score")
    assert_rows_equal(
        phrases_df, [(product, "long life", 1_000) for product in PRODUCTS]
    )
    assert (
        0
        < count_shuffled_rows(phrases_df._jdf.queryExecution().executedPlan())
        < NUM_PAIRS / 3
    )


@pytest.fixture
def many_products(comments):
    """Distribute the comments over 100 products, each with enough terms to fill a word cloud."""
    return comments.withColumn("product", (col("seq") % 100).cast("string"))


def test_build_avoids_per_term_shuffle(many_products, lookups, shuffles, tmp_path):
    dashboard = build_dashboard(many_products, *lookups, str(tmp_path))
    assert dashboard.table("terms").count() == 100 * CLOUD_SIZE
    assert NUM_COMMENTS <= sum(shuffles) < 2 * NUM_COMMENTS


def test_build_limits_terms_per_write_task(
    many_products, lookups, tmp_path, monkeypatch
):
    monkeypatch.setattr("renown.plans.dashboard.TASK_TERMS", 5 * CLOUD_SIZE)
    dashboard = build_dashboard(many_products, *lookups, str(tmp_path), buckets=1)
    per_file_df = (
        dashboard.table("terms")
        .withColumn("file", input_file_name())
        .groupBy("file")
        .count()
    )
    term_counts = [row["count"] for row in per_file_df.collect()]
    assert sum(term_counts) == 100 * CLOUD_SIZE and max(term_counts) < 15 * CLOUD_SIZE


@pytest.mark.parametrize(
    ("query", "column"),
    [(top_terms, "term"), (term_collocations, "phrase"), (dashboard_build, "top_term")],
)
def test_stored_texts_are_not_copied(
    spark, comments, lookups, writes, tmp_path, query, column
):
    for name, df in zip(
        ("stored_comments", "countries", "lexicon"), (comments, *lookups)
    ):
        df.write.parquet(table_path(str(tmp_path), name))
    writes.clear()
    result_df = query(spark, str(tmp_path)).filter(col(column) == "long life")
    assert_rows_equal(result_df.select("product"), [(product,) for product in PRODUCTS])
    assert sum(write.rows for write in writes) < NUM_COMMENTS / 3


def test_many_common_terms_do_not_trigger_full_bigram_shuffle(
    spark, odd_dir, comments, all_large, monkeypatch
):
    monkeypatch.setattr("renown.operators.terms.RARE_FREQUENCY", 2)
    phrases_df = find_collocations(
        comments, load_stop_words(spark, odd_dir), threshold=50
    ).drop("score")
    assert_rows_equal(
        phrases_df, [(product, "long life", 1_000) for product in PRODUCTS]
    )
    assert (
        0
        < count_shuffled_rows(phrases_df._jdf.queryExecution().executedPlan())
        < NUM_PAIRS / 3
    )


@pytest.mark.parametrize("room", [0, 50_000])
def test_collocations_are_complete_when_common_terms_exceed_broadcast_limit(
    spark, odd_dir, comments, monkeypatch, room
):
    stop_words = load_stop_words(spark, odd_dir)
    expected = find_collocations(comments, stop_words, threshold=12).collect()
    broadcast_counts = []
    original_broadcast = broadcast

    def broadcast_spy(df):
        broadcast_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    for limit, value in (
        ("WHOLE_PRODUCT_BYTES", 0),
        ("RARE_FREQUENCY", 2),
        ("COMMON_BYTES", room),
    ):
        monkeypatch.setattr(f"renown.operators.terms.{limit}", value)
    assert_rows_equal(find_collocations(comments, stop_words, threshold=12), expected)
    assert len(expected) > 100 and room / 100 <= sum(broadcast_counts) <= room / 50
