"""Build the product catalog by traversing a shop's categories and menus.

Links and titles are stored as arrays on each page's row, so following a link is a single-row
lookup by URL, regardless of how many pages link to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    when,
)

from renown.functions.markup import DEFAULT_SELECTORS, Selectors
from renown.functions.sentiment import verdict_color
from renown.operators.graphs import find_reachable_nodes
from renown.operators.joins import lookup_join
from renown.operators.reports import sentiment_sum_aggs, count_sentiments
from renown.operators.shop_pages import (
    ALL_PARTS,
    SAVE_ORDER,
    explode_categories,
    get_latest_shop_pages,
    deduplicated_links,
    distinct_product_titles,
)
from renown.sources.scratch import materialize

CATEGORY_KEY = ("site", "category")
MENU_PATH = (*CATEGORY_KEY, "subcategory", "subsubcategory")


def site_map(
    snapshots: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Parse all current pages once into a table of ``categories``, ``menu`` and ``products``."""
    pages = get_latest_shop_pages(snapshots, ALL_PARTS, selectors).select(
        "url",
        "site",
        "save_id",
        "categories",
        deduplicated_links().alias("menu"),
        distinct_product_titles().alias("products"),
    )
    return materialize(pages, "site-map")


def _get_landing_urls(pages: DataFrame, category_urls: DataFrame) -> DataFrame:
    home_pages = pages.filter(col("url") == concat("site", lit("/")))
    selectable_categories = (
        explode_categories(home_pages).filter("selectable").select(*CATEGORY_KEY)
    )
    non_null_urls = category_urls.filter(col("url").isNotNull()).select(
        *CATEGORY_KEY, "url"
    )
    return non_null_urls.distinct().join(
        selectable_categories, list(CATEGORY_KEY), "left_semi"
    )


def _join_pages_by_url(
    df: DataFrame, pages: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given ``columns`` from ``pages``, joining on ``url``."""
    return lookup_join(df, pages.select("url", *columns), ["url"], how)


def get_landing_pages(pages: DataFrame, category_urls: DataFrame) -> DataFrame:
    """Return the URLs of selectable home page categories, with their ``save_id`` if saved."""
    landing_pages = _join_pages_by_url(
        _get_landing_urls(pages, category_urls), pages, "save_id", how="left"
    )
    return landing_pages.select(*CATEGORY_KEY, "url", "save_id")


def build_menu_paths(pages: DataFrame, category_urls: DataFrame) -> DataFrame:
    """Return each path through the three-level menu, with the ``url`` of its product listing.

    A subcategory whose page has no links lists its own products and has no third level.
    """
    link_name = col("link_name")
    link_url = col("link_url")
    subcategories = (
        _join_pages_by_url(_get_landing_urls(pages, category_urls), pages, "menu")
        .select(*CATEGORY_KEY, inline("menu"))
        .select(*CATEGORY_KEY, link_name.alias("subcategory"), link_url.alias("url"))
    )
    return (
        _join_pages_by_url(subcategories, pages, "menu", how="left")
        .select("*", inline_outer("menu"))
        .withColumns({"subsubcategory": link_name, "url": coalesce(link_url, "url")})
        .select(*MENU_PATH, "url")
        .distinct()
    )


def build_menu_catalog(pages: DataFrame, category_urls: DataFrame) -> DataFrame:
    """Return one row per distinct menu path and product."""
    listings = _join_pages_by_url(
        build_menu_paths(pages, category_urls), pages, "products"
    )
    return listings.select(*MENU_PATH, explode("products").alias("product")).distinct()


def crawl(pages: DataFrame, category_urls: DataFrame) -> DataFrame:
    """Return every URL reachable from each category, with its minimum number of ``hops``."""
    start_nodes = _get_landing_urls(pages, category_urls).withColumnRenamed(
        "url", "node"
    )
    adjacency = pages.filter(size("menu") > 0).select(
        col("url").alias("node"), col("menu.link_url").alias("targets")
    )
    return find_reachable_nodes(start_nodes, adjacency, CATEGORY_KEY).withColumnRenamed(
        "node", "url"
    )


def compute_crawl_coverage(pages: DataFrame, category_urls: DataFrame) -> DataFrame:
    """Return the reachable URLs, with ``is_saved`` false for those still to be fetched."""
    reachable_urls = _join_pages_by_url(
        crawl(pages, category_urls), pages, "save_id", how="left"
    )
    return reachable_urls.select(
        *CATEGORY_KEY, "url", "hops", col("save_id").isNotNull().alias("is_saved")
    )


def get_leaf_page_products(pages: DataFrame, category_urls: DataFrame) -> DataFrame:
    """Return each category's leaf page products at any depth, flagging those in the menu."""
    leaf_pages = pages.filter(coalesce(array_size("menu"), lit(0)) == 0)
    product_key = [*CATEGORY_KEY, "product"]
    leaf_products = (
        _join_pages_by_url(crawl(pages, category_urls), leaf_pages, "products")
        .withColumn("product", explode("products"))
        .groupBy(*product_key)
        .agg(F.min("hops").alias("min_hops"), count("*").alias("page_count"))
    )
    menu_products = build_menu_catalog(pages, category_urls).select(
        *product_key, lit(True).alias("in_menu")
    )
    return leaf_products.join(menu_products.distinct(), product_key, "left").fillna(
        {"in_menu": False}
    )


def filter_catalog(
    catalog: DataFrame,
    category: str,
    subcategory: str,
    product: str,
    search_text: str = "",
) -> DataFrame:
    """Filter the catalog to the sidebar selection, or return all rows if ``search_text`` is set."""
    if search_text:
        return catalog
    return catalog.filter(
        (col("category") == category)
        & (col("subcategory") == subcategory)
        & (col("product") == product)
    )


def aggregate_category_sentiment(catalog: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate sentiment per subcategory, with category totals under a null subcategory.

    Each product is counted once per group. ``color`` is null for groups with no rated products.
    """
    group_keys = [*CATEGORY_KEY, "subcategory"]
    rollup_subcategory = explode(array("subcategory", lit(None))).alias("subcategory")
    group_products = catalog.select(
        *CATEGORY_KEY, rollup_subcategory, "product"
    ).distinct()
    color = verdict_color(col("pos_count"), col("neg_count"))
    return (
        lookup_join(
            group_products, count_sentiments(comments, ["product"]), ["product"], "left"
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("products"),
            count("total").alias("rated_products"),
            *sentiment_sum_aggs(),
        )
        .withColumn("color", when(col("rated_products") > 0, color))
    )


def build_listing_history(snapshots: DataFrame) -> DataFrame:
    """Return when each title was first and last seen at a URL, and whether it is still listed.

    ``snapshots`` has one row per saved version of each URL, with the ``products`` it lists.
    """
    version = struct(*SAVE_ORDER)
    latest_versions = snapshots.groupBy("url").agg(F.max(version).alias("current_save"))
    title_history = (
        snapshots.withColumn("title", explode("products"))
        .groupBy("url", "title")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max(version).alias("last_save"),
            count("*").alias("save_count"),
        )
    )
    return lookup_join(title_history, latest_versions, ["url"]).select(
        "url",
        "title",
        "first_seen",
        col("last_save.fetched_at").alias("last_seen"),
        "save_count",
        (col("last_save") == col("current_save")).alias("still_listed"),
    )
