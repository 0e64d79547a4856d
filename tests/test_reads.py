"""Check that jobs avoid redundant table scans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from renown.operators.terms import get_stop_words, build_word_cloud
from renown.plans.dashboard import build_dashboard, update_dashboard
from renown.sources.store import ProductStore
from renown.sources.tables import create_products_df, read_table
from renown.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_table,
    override_session_settings,
)

# Synthetic comments, including a duplicate row, nulls and an empty string.
COMMENTS = [
    ("lamp", 0, "bright lamps", "Japan", None, 1),
    ("lamp", 0, "bright lamps", "Japan", None, 1),
    ("lamp", 1, "the lamp", None, None, 0),
    ("lamp", 2, None, "France", None, None),
    ("tent", 0, None, "France", None, None),
    ("fan", 0, "", "Japan", None, None),
    ("kettle", 0, "loud", "Japan", None, 0),
    (None, 0, "nameless", "Japan", None, 1),
]


@pytest.fixture
def inputs(monkeypatch) -> list[set[str]]:
    """Record the input files of each Parquet write, including writes to scratch tables."""
    files_per_write = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        files_per_write.append(set(writer._df.inputFiles()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return files_per_write


def count_table_reads(table_df: DataFrame, files_per_write: list[set[str]]) -> int:
    return sum(not files.isdisjoint(table_df.inputFiles()) for files in files_per_write)


@pytest.fixture
def store(spark, tmp_path) -> ProductStore:
    product_store = ProductStore(spark, str(tmp_path / "store"), buckets=1)
    product_store.overwrite(make_table(spark, "stored_comments", COMMENTS))
    return product_store


@pytest.fixture
def lookups(spark, odd_dir):
    return [read_table(spark, odd_dir, name) for name in ("countries", "lexicon")]


def test_dashboard_build_computes_counts_and_sizes_in_one_pass(
    store, lookups, inputs, tmp_path
):
    build_dashboard(
        store.read("lamp"), *lookups, str(tmp_path / "dashboard"), reread=True
    )
    assert count_table_reads(store.read(), inputs) == 2


def test_dashboard_update_reads_store_once_and_never_reads_own_output(
    spark, store, lookups, inputs, tmp_path
):
    path = str(tmp_path / "dashboard")
    build_dashboard(store.read(), *lookups, path, buckets=1)
    store.replace(store.read().limit(0), create_products_df(spark, ["kettle"]))
    inputs.clear()
    changed_df = create_products_df(
        spark, ["lamp", "lamp", "tent", "kettle", "unknown", None]
    )
    updated = update_dashboard(store, changed_df, *lookups, path)
    assert_rows_equal(
        updated.summary().select("product", "total", "top_term", "term_rows"),
        [("lamp", 4, "lamp", 2), ("tent", 1, None, 0), ("fan", 1, None, 0)]
        + [(None, 1, "nameless", 1)],
    )
    assert (
        count_table_reads(store.read(), inputs),
        count_table_reads(updated.rows, inputs),
    ) == (1, 0)
    unchanged = update_dashboard(store, changed_df.limit(0), *lookups, path)
    assert set(unchanged.rows.inputFiles()) == set(updated.rows.inputFiles())


def test_product_size_is_summed_across_countries(
    store, lookups, inputs, tmp_path, monkeypatch
):
    lamp_df = store.read("lamp")
    expected = build_word_cloud(lamp_df, get_stop_words(lookups[1])).collect()
    monkeypatch.setattr("renown.operators.terms.WHOLE_PRODUCT_BYTES", 40)
    inputs.clear()
    dashboard = build_dashboard(
        lamp_df, *lookups, str(tmp_path / "dashboard"), reread=True
    )
    assert_rows_equal(dashboard.table("terms"), expected)
    assert any("term-counts" in file for files in inputs for file in files)


def test_replace_infers_unlisted_keys_from_new_rows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, value string", ["id"], buckets=1
    )
    table.overwrite(spark.range(3).selectExpr("id", "'old' AS value"))
    table.replace(spark.range(1).selectExpr("id", "'new' AS value"), spark.range(1, 2))
    assert_rows_equal(table.read(), [(0, "new"), (2, "old")])


def make_deliveries_df(spark, *rows: tuple) -> DataFrame:
    schema = (
        "product string, seq bigint, text string, run_id bigint, record_offset bigint"
    )
    return spark.createDataFrame(list(rows), schema)


def count_scans(df: DataFrame, *paths: str) -> list[int]:
    with override_session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        scan_lines = [
            line for line in get_executed_plan(df).splitlines() if "FileScan" in line
        ]
    return [sum(path in line for line in scan_lines) for path in paths]


def test_adopted_and_upserted_rows_are_each_scanned_once(spark, store, tmp_path):
    store.read().write.parquet(str(tmp_path / "legacy"))
    store.adopt(str(tmp_path / "legacy"))
    store.upsert(make_deliveries_df(spark, ("lamp", 5, "new", 1, 0)))
    assert count_scans(store.read(), "/legacy", "/store/rows/") == [1, 1]


@pytest.mark.parametrize("adopted", [False, True])
def test_tracked_runs_resolve_late_duplicate_and_null_rows(
    spark, store, tmp_path, adopted
):
    if adopted:
        store.read().write.parquet(str(tmp_path / "legacy"))
        store.adopt(str(tmp_path / "legacy"))
    store.upsert(
        make_deliveries_df(spark, ("tent", 1, "first", 2, 1), ("tent", 2, None, 2, 2))
    )
    if not adopted:
        store.compact()
    later_rows = [
        ("tent", 1, "again", 2, 3),
        ("tent", 3, "late", 1, 4),
        ("new", 0, "", -1, 5),
    ]
    null_key_rows = [
        ("fan", None, None, 1, None),
        ("kettle", 1, "no run", None, 6),
        (None, 1, "x", 1, 7),
    ]
    store.upsert(make_deliveries_df(spark, *later_rows, *later_rows, *null_key_rows))
    store.upsert(make_deliveries_df(spark))
    unchanged_rows = [row[:3] for row in COMMENTS if row[0] in ("lamp", None)]
    expected = [
        *unchanged_rows,
        ("tent", 1, "again"),
        ("tent", 2, None),
        ("new", 0, ""),
    ]
    assert_rows_equal(store.read(columns=["product", "seq", "text"]), expected)


@pytest.mark.parametrize("seq_type", ["bigint", "int"])
def test_latest_run_selection_includes_adopted_table(spark, store, tmp_path, seq_type):
    (legacy_dir := tmp_path / "legacy").mkdir()
    store.adopt(str(legacy_dir))
    store.upsert(
        make_deliveries_df(spark, ("lamp", 1, "new", 2, 0), ("tent", 1, "new", 2, 1))
    )
    assert store.read().count() == 2
    no_run_id_df = spark.sql(
        f"SELECT 'tent' AS product, {seq_type}(0) AS seq, 'old' AS text"
    )
    for df in (no_run_id_df, make_deliveries_df(spark, ("lamp", 0, "newer", 3, 0))):
        df.write.mode("append").parquet(str(legacy_dir))
    assert_rows_equal(
        store.read(columns=["product", "text"]), [("lamp", "newer"), ("tent", "new")]
    )
