"""Catalog jobs that build the menu catalog and each page's listing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renown.functions.markup import DEFAULT_SELECTORS, Selectors
from renown.operators.catalog import build_listing_history, build_menu_catalog, site_map
from renown.operators.joins import lookup_join
from renown.operators.shop_pages import distinct_product_titles, parse_snapshots
from renown.sources.versioned import VersionedTable

CATALOG_SCHEMA = "site string, category string, subcategory string, subsubcategory string, product string"
_SNAPSHOT_SCHEMA = (
    "url string, save_id bigint, fetched_at timestamp_ntz, products array<string>"
)
_LISTING_SCHEMA = (
    "url string, title string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "save_count bigint, still_listed boolean"
)


def get_catalog_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the catalog table at ``path``."""
    return VersionedTable(spark, path, CATALOG_SCHEMA)


def build_catalog(
    snapshots: DataFrame,
    category_urls: DataFrame,
    path: str,
    selectors: Selectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Build the catalog from page snapshots, overwrite the table at ``path`` and read it back."""
    table = get_catalog_table(snapshots.sparkSession, path)
    table.overwrite(build_menu_catalog(site_map(snapshots, selectors), category_urls))
    return table.read()


class ListingTable:
    """Incrementally tracks when each title was first and last seen on a page.

    The titles from every merged snapshot are stored alongside the listing, without the HTML.
    Listing rows are derived from them, so merges are idempotent and batches can arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = 30,
        buckets: int | None = None,
    ) -> None:
        self._compact_after = compact_after
        self._listing = VersionedTable(
            spark, path, _LISTING_SCHEMA, ["url"], buckets=buckets
        )
        self._sightings = VersionedTable(
            spark,
            f"{path}/sightings",
            _SNAPSHOT_SCHEMA,
            ["url", "save_id"],
            buckets=buckets,
        )

    def merge(
        self, snapshots: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
    ) -> None:
        """Merge a batch of snapshots, reading and rewriting only the buckets for its URLs."""
        parsed = parse_snapshots(snapshots, ["titles"], selectors)
        self._sightings.upsert(parsed.withColumn("products", distinct_product_titles()))
        urls = snapshots.select("url").distinct()
        affected_snapshots = lookup_join(
            self._sightings.read(urls), urls, ["url"], "left_semi"
        )
        self._listing.replace(build_listing_history(affected_snapshots))
        self._sightings.fold_upserts(self._compact_after)

    def read(self) -> DataFrame:
        """Return one row per URL and title."""
        return self._listing.read()
