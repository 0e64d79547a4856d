"""Shop catalog queries over page snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from renown.operators import catalog, shop_pages
from renown.operators.groups import get_most_frequent
from renown.plans.catalog import ListingTable, build_catalog
from renown.sources.scratch import scratch_path
from renown.sources.tables import read_table


def _read_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "catalog_pages", spread=True)


def _current(spark: SparkSession, sf_dir: str, part: str) -> DataFrame:
    return shop_pages.get_latest_shop_pages(_read_snapshots(spark, sf_dir), [part])


def _load_site_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.site_map(_read_snapshots(spark, sf_dir))


def _read_category_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "category_urls")


def extract_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract category names from the search box in each page's latest snapshot."""
    return shop_pages.explode_categories(_current(spark, sf_dir, "categories"))


def extract_category_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract subcategory links from each page's latest snapshot."""
    return shop_pages.explode_links(_current(spark, sf_dir, "links"))


def dedupe_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate menu links in each page's latest snapshot, keeping one URL per link name."""
    return shop_pages.explode_menu_links(_current(spark, sf_dir, "links"))


def extract_product_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract product titles from each page's latest snapshot."""
    return shop_pages.explode_titles(_current(spark, sf_dir, "titles"))


def category_page_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each shop category's landing page and flag whether it has a snapshot."""
    pages = _current(spark, sf_dir, "categories")
    return catalog.get_landing_pages(pages, _read_category_urls(spark, sf_dir))


def catalog_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each path in the three-level menu with its product listing page."""
    return catalog.build_menu_paths(
        _load_site_map(spark, sf_dir), _read_category_urls(spark, sf_dir)
    )


def catalog_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the catalog of menu paths and products, and read it back."""
    path = scratch_path(spark, "catalog")
    return build_catalog(
        _read_snapshots(spark, sf_dir), _read_category_urls(spark, sf_dir), path
    )


def filter_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the sidebar filter for the most frequent selection, with and without search text."""
    catalog_df = catalog_build(spark, sf_dir)
    most_frequent = get_most_frequent(
        catalog_df, ["category", "subcategory", "product"]
    )
    selection = most_frequent[0] if most_frequent else ("", "", "")
    filtered_dfs = [
        catalog.filter_catalog(catalog_df, *selection, text).select(
            lit(text).alias("search_text"), "*"
        )
        for text in ("", "kettle")
    ]
    return reduce(DataFrame.unionByName, filtered_dfs)


def category_reputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate stored sentiment by subcategory and by category."""
    catalog_df = catalog.build_menu_catalog(
        _load_site_map(spark, sf_dir), _read_category_urls(spark, sf_dir)
    )
    return catalog.aggregate_category_sentiment(
        catalog_df, read_table(spark, sf_dir, "stored_comments")
    )


def catalog_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every page reachable from each category, at any depth."""
    return catalog.compute_crawl_coverage(
        _load_site_map(spark, sf_dir), _read_category_urls(spark, sf_dir)
    )


def catalog_deep_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's products at any depth, flagging those shown in the menu."""
    return catalog.get_leaf_page_products(
        _load_site_map(spark, sf_dir), _read_category_urls(spark, sf_dir)
    )


def catalog_listing_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a listing table from earlier snapshots, then merge in the last day's snapshots."""
    snapshots = _read_snapshots(spark, sf_dir)
    fetch_date = to_date("fetched_at")
    latest_date = (
        read_table(spark, sf_dir, "catalog_pages").agg(F.max(fetch_date)).first()[0]
    )
    listing = ListingTable(spark, scratch_path(spark, "listing"))
    listing.merge(snapshots.filter(fetch_date < latest_date))
    listing.merge(snapshots.filter(fetch_date == latest_date))
    return listing.read()
