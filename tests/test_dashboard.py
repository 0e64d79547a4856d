"""Tests for building, updating and displaying the dashboard."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from renown.plans.dashboard import (
    DASHBOARD_COLUMNS,
    Dashboard,
    build_dashboard,
    get_product_page,
    update_dashboard,
)
from renown.queries import dashboard_sql
from renown.queries.inputs import create_scratch_store
from renown.sources.tables import create_products_df, read_table
from tests.support import assert_matches_sql, assert_rows_equal, make_table

LAMP_COMMENTS = [
    ("lamp", 0, "bright lamps", "Japan", None, 1),
    ("lamp", 1, "the lamp", "France", None, 0),
    ("lamp", 2, None, "France", None, None),
]


@pytest.fixture
def lookups(spark, odd_dir):
    return [read_table(spark, odd_dir, name) for name in ("countries", "lexicon")]


def test_rebuild_overwrites_tables_and_matches_sql(spark, odd_dir, lookups, tmp_path):
    comments_df = read_table(spark, odd_dir, "stored_comments")
    build_dashboard(
        comments_df.withColumn("product", lit("gone")), *lookups, str(tmp_path)
    )
    build_dashboard(comments_df, *lookups, str(tmp_path))
    dashboard = Dashboard.read(spark, str(tmp_path))
    assert_matches_sql(
        dashboard.table("totals"), odd_dir, dashboard_sql.REPUTATION_TOTALS
    )
    assert_matches_sql(
        dashboard.table("countries"), odd_dir, dashboard_sql.DISTINCT_COUNTRIES
    )
    assert_matches_sql(
        dashboard.table("shares"), odd_dir, dashboard_sql.SENTIMENT_DISTRIBUTION
    )
    assert_matches_sql(
        dashboard.table("markers"), odd_dir, dashboard_sql.COUNTRY_REPUTATION
    )
    assert_matches_sql(dashboard.table("terms"), odd_dir, dashboard_sql.TOP_TERMS)


def test_update_matches_rebuild_and_rewrites_only_affected_buckets(
    spark, odd_dir, lookups, tmp_path
):
    store = create_scratch_store(spark, odd_dir)
    path = str(tmp_path / "updated")
    original_files = set(
        build_dashboard(store.read(), *lookups, path).rows.inputFiles()
    )
    changed_products_df = create_products_df(spark, ["lamp", "Blue Kettle", "unknown"])
    store.replace(
        make_table(spark, "stored_comments", LAMP_COMMENTS), changed_products_df
    )
    for _ in range(2):
        updated = update_dashboard(store, changed_products_df, *lookups, path)
    rebuilt = build_dashboard(store.read(), *lookups, str(tmp_path / "rebuilt"))
    for name in DASHBOARD_COLUMNS:
        assert_rows_equal(updated.table(name), rebuilt.table(name).collect())
    replaced_files = original_files.difference(updated.rows.inputFiles())
    assert (
        1 <= len({Path(file).parent for file in replaced_files}) <= 3
        and replaced_files < original_files
    )


def test_product_page_reads_single_bucket(spark, lookups, tmp_path):
    other_comments = [
        (name, 0, "other", "Japan", None, 1) for name in ("Lamp", "lamp ", *"abcdef")
    ]
    build_dashboard(
        make_table(spark, "stored_comments", LAMP_COMMENTS + other_comments),
        *lookups,
        str(tmp_path),
    )
    page_df = get_product_page(spark, str(tmp_path), "lamp")
    assert len({Path(file).parent for file in page_df.inputFiles()}) == 1
    assert_rows_equal(
        page_df.select("panel", "item", "place", "amount", "share", "color"),
        [
            ("totals", "total", None, 3, None, None),
            ("totals", "positive", None, 1, None, None),
            ("totals", "negative", None, 1, None, None),
            ("countries", "Japan", 1, None, None, None),
            ("countries", "France", 2, None, None, None),
            ("donut", "positive", None, 1, 1.0, "green"),
            ("map", "Japan", None, None, None, "green"),
            ("map", "France", None, None, None, "red"),
            ("cloud", "lamp", 1, 2, 1.0, None),
            ("cloud", "bright", 2, 1, 0.5, None),
        ],
    )
    france_donut_df = get_product_page(spark, str(tmp_path), "lamp", "France").filter(
        "panel = 'donut'"
    )
    assert_rows_equal(france_donut_df.select("item", "amount"), [("negative", 1)])
    assert get_product_page(spark, str(tmp_path), "unknown").isEmpty()


@pytest.mark.parametrize("limit", ["WHOLE_PRODUCT_BYTES", "MAX_INLINE_STOPS"])
def test_word_clouds_aggregated_across_tasks_are_complete(
    spark, odd_dir, lookups, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(f"renown.operators.terms.{limit}", 0)
    dashboard = build_dashboard(
        read_table(spark, odd_dir, "stored_comments"), *lookups, str(tmp_path)
    )
    assert_matches_sql(dashboard.table("terms"), odd_dir, dashboard_sql.TOP_TERMS)


def test_product_without_valid_words_is_written_with_no_terms(spark, lookups, tmp_path):
    comments_df = make_table(
        spark, "stored_comments", [("lamp", 0, "the 12", "Japan", None, 1)]
    )
    summary_df = build_dashboard(comments_df, *lookups, str(tmp_path)).summary()
    assert_rows_equal(
        summary_df.select("product", "total", "term_rows"), [("lamp", 1, 0)]
    )
