"""Tests that a streaming word cloud's stored term counts merge exactly, with a small shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from renown.queries.inputs import load_stop_words
from renown.sources.topic import FolderTopic
from renown.sources.versioned import VersionedTable
from renown.streaming.reports import start_word_cloud_stream
from renown.streaming.sinks import StreamSettings
from renown.streaming.tables import open_term_count_table
from tests.builders import record
from tests.support import assert_rows_equal, make_table


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return the total shuffle bytes written."""
    df.collect()
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
    return total_bytes


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    """Create a term count table from two overlapping batches of synthetic words."""
    term_table = open_term_count_table(spark, str(tmp_path))
    word_expr = "left(md5(string(id)), 7)"
    for batch in (1, 2):
        ids_df = spark.range(8_000 * batch, 8_000 * batch + 10_000)
        columns = (
            f"{word_expr} AS stem",
            f"{word_expr} AS term",
            f"{batch} AS frequency",
        )
        term_table.upsert(
            ids_df.selectExpr("md5(string(id % 100)) AS product", *columns)
        )
    return term_table


def test_count_merge_shuffles_under_half_the_bytes_of_generic_merge(spark, table):
    counts_df = table.read()
    generic_df = VersionedTable(
        spark, table.versions.path, counts_df.schema.toDDL(), table.key
    ).read()
    assert 0 < measure_shuffle_bytes(counts_df) < measure_shuffle_bytes(generic_df) / 2
    assert_rows_equal(counts_df, generic_df.collect())


def test_count_merge_partitions_scale_with_data_size(table, monkeypatch):
    monkeypatch.setattr("renown.streaming.tables.MERGE_BYTES", 16 << 10)
    assert table.read().rdd.getNumPartitions() > 10


def test_counts_edge_case_and_duplicate_records_across_compaction(
    spark, odd_dir, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    path = str(tmp_path / "terms")
    settings = StreamSettings(str(tmp_path / "checkpoint"), compact_after=2)

    def process_batch(*texts: str | None) -> DataFrame:
        # Synthetic records, all with the same offset and seq.
        records = [record(0, "p", 1, 0, text) for text in texts]
        make_table(spark, "topic_records", records).write.mode("append").parquet(
            topic.path
        )
        job = start_word_cloud_stream(
            topic.read_stream(), load_stop_words(spark, odd_dir), path, settings
        )
        return job.finish().select("term", "term_rank", "frequency")

    assert process_batch(None, "", "the 12").isEmpty()
    assert_rows_equal(
        process_batch("lamps", "lamps", "s", None), [("lamps", 1, 2), ("s", 2, 1)]
    )
    assert_rows_equal(
        process_batch("glass"), [("lamps", 1, 2), ("glass", 2, 1), ("s", 3, 1)]
    )
    assert open_term_count_table(spark, path).pending_changes() == 0
    assert_rows_equal(
        process_batch("Lamp"), [("lamp", 1, 3), ("glass", 2, 1), ("s", 3, 1)]
    )
