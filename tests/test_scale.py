"""Tests for data skew handling and the query plan properties needed at scale."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from renown.operators.graphs import find_reachable_nodes
from renown.operators.groups import get_top_n_per_group, with_exclusive_prefix_sum
from renown.operators.harvest import collect_comments
from renown.operators.joins import fan_out_join, lookup_join
from renown.operators.responses import current_pages
from renown.operators.terms import build_word_cloud
from renown.queries import collection, dashboard, topic
from renown.queries.inputs import load_stop_words
from renown.sources.scratch import scratch_path, get_checkpoint_dir
from renown.sources.tables import read_table
from tests.builders import day, make_comment_page_response
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_table,
    override_session_settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_skewed_df(spark, num_rows: int, value_col: str):
    """Create a DataFrame in which about 90% of the rows have key 0."""
    return spark.range(num_rows).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", f"id AS {value_col}"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_between_aggregations_splits_skewed_partition(spark, how):
    df = make_skewed_df(spark, 100_000, "value")
    with override_session_settings(spark, NO_BROADCAST | TINY_PARTITIONS):
        joined_df = lookup_join(
            df, df.filter("key < 500").groupBy("key").count(), ["key"], how
        )
        assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left_df = make_skewed_df(spark, 600, "a")
    right_df = make_skewed_df(spark, 200, "b")
    joined_df = fan_out_join(left_df, right_df, "key", ["a"], ["b"], pairs_per_cell=100)
    rows = joined_df.select("key", "a", "b", spark_partition_id()).collect()
    assert_rows_equal(left_df.join(right_df, "key"), [row[:3] for row in rows])
    assert max(Counter(row[3] for row in rows).values()) < 0.5 * len(rows)


def test_collect_comments_distributes_hot_video_across_partitions(spark):
    hits_df = spark.range(20_000).selectExpr(
        "string(id) product",
        "'Japan' country",
        "0 country_ord",
        "1 video_rank",
        "'hot' video_id",
    )
    fetch_row = (1, "hot", 1, None, day(0), make_comment_page_response("x" * 30), None)
    fetches_df = make_table(spark, "comment_pages", [fetch_row])
    comments_df = collect_comments(hits_df, current_pages(fetches_df), fetches_df)
    partition_sizes = [
        row["count"]
        for row in comments_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 240_000


@pytest.mark.parametrize("positions", ["dense", "sparse"])
def test_blockwise_prefix_sum_matches_sequential_sum(spark, positions):
    rng = Random(5)
    sort_keys = set(range(-5_000, 5_000))
    if positions == "sparse":
        sort_keys = {rng.getrandbits(bits) for bits in range(1, 64) for _ in range(40)}
        sort_keys |= {-sort_key - 1 for sort_key in sort_keys}
    rows = [
        (key, sort_key, rng.randrange(4))
        for key in "ab"
        for sort_key in sorted(sort_keys)
    ]
    expected = [
        (*row, prefix_sum)
        for group in (rows[: len(sort_keys)], rows[len(sort_keys) :])
        for row, prefix_sum in zip(
            group, accumulate((row[2] for row in group), initial=0)
        )
    ]
    df = spark.createDataFrame(
        rows, "key string, place bigint, weight int"
    ).repartition(3)
    assert_rows_equal(
        with_exclusive_prefix_sum(df, ["key"], "place", col("weight"), "before"),
        expected,
    )


@pytest.mark.parametrize("n", [3, 1_200])
def test_top_n_applies_partial_limit_before_final_ranking(spark, n):
    ranked_df = get_top_n_per_group(
        make_skewed_df(spark, 5_000, "value").filter("key = 0"),
        ["key"],
        ["value"],
        n,
        "place",
    )
    values = [value for value in range(5_000) if value % 10 or value == 0][:n]
    assert_rows_equal(ranked_df.select("place", "value"), enumerate(values, 1))
    plan = get_executed_plan(ranked_df)
    assert f"row_number(), {n}, Partial" in plan or plan.count("Window [") == 2


def test_graph_search_finds_shortest_distances_in_long_cycle_with_shortcut(spark):
    adjacency = {node: [(node + 1) % 60] for node in range(60)} | {5: [6, 25, 5]}
    adjacency_df = spark.createDataFrame(
        list(adjacency.items()), "node int, targets array<int>"
    )
    start_nodes_df = spark.createDataFrame(
        [("a", 0), ("b", 99)], "walk string, node int"
    )
    expected = [("a", node, node if node < 25 else node - 19) for node in range(60)]
    assert_rows_equal(
        find_reachable_nodes(start_nodes_df, adjacency_df, ["walk"]),
        [*expected, ("b", 99, 0)],
    )


def test_records_are_parsed_once_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(topic.topic_country_verdicts(spark, sample_dir))
    assert plan.count("from_json") == 2 and "Python" not in plan


def test_video_search_uses_only_equi_joins(spark, sample_dir):
    with override_session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(collection.geo_video_search(spark, sample_dir))
    assert (
        "Cartesian" not in plan and "NestedLoop" not in plan and "Broadcast" not in plan
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    totals_plan = get_executed_plan(dashboard.reputation_totals(spark, sample_dir))
    assert "ReadSchema: struct<product:string,sentiment:int>" in totals_plan
    distinct_plan = get_executed_plan(
        dashboard.approx_distinct_comments(spark, sample_dir)
    )
    assert (
        "ReadSchema: struct<product:string,text:string,updated_at:string>"
        in distinct_plan
    )
    filter_plan = get_executed_plan(dashboard.filter_comments(spark, sample_dir))
    assert (
        filter_plan.count("FileScan") == 1 and "EqualTo(country,France)" in filter_plan
    )


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert scratch_path(spark, "rows").startswith(get_checkpoint_dir(spark))

    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_word_cloud_scans_input_once(spark, odd_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    comments_df = read_table(spark, odd_dir, "stored_comments")
    cloud_df = build_word_cloud(
        comments_df.mapInArrow(count_rows, comments_df.schema),
        load_stop_words(spark, odd_dir),
    )
    assert cloud_df.collect() and rows_read.value == comments_df.count()
