"""Parse shop page snapshots into rows of categories, links and product titles.

Pages are parsed map-side in Arrow batches, and the HTML is dropped before the shuffle that
selects the latest snapshot of each URL.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    col,
    concat,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from renown.functions.compute_once import bind, with_computed_columns
from renown.functions.markup import DEFAULT_SELECTORS, Selectors, ShopPage
from renown.operators.groups import get_latest_records

SAVE_ORDER = ("fetched_at", "save_id")
PART_TYPES = {
    "categories": pa.list_(pa.string()),
    "links": pa.list_(pa.struct([("name", pa.string()), ("href", pa.string())])),
    "titles": pa.list_(pa.struct([("layout", pa.string()), ("title", pa.string())])),
}
ALL_PARTS = tuple(PART_TYPES)


def _may_contain_parts(
    html: Column, parts: Sequence[str], selectors: Selectors
) -> Column:
    """Return false for pages that cannot contain any requested part, to skip parsing in Python."""
    selectors_by_part = {
        "categories": [selectors.category_box_id],
        "links": [selectors.link_item_class],
        "titles": [selectors.grid_title_classes, selectors.list_title_classes],
    }
    # Any ID or class name could be encoded with numeric HTML entities.
    may_match = html.contains("&#")
    for part in parts:
        for selector in selectors_by_part[part]:
            may_match |= html.contains(selector.split()[0])
    return may_match


def parse_snapshots(
    snapshots: DataFrame,
    parts: Sequence[str] = ALL_PARTS,
    selectors: Selectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Replace ``html`` with one array column per requested part, null or empty if it is absent."""
    page_type = pa.struct([(part, PART_TYPES[part]) for part in parts])

    def extract_parts(html: str) -> dict[str, list]:
        page = ShopPage(html, selectors)
        return {part: getattr(page, part)() for part in parts}

    @arrow_udf(from_arrow_type(page_type))
    def parse_pages(pages: pa.Array) -> pa.Array:
        parsed = [extract_parts(html) if html else None for html in pages.to_pylist()]
        return pa.array(parsed, page_type)

    html = when(_may_contain_parts(col("html"), parts, selectors), col("html"))
    other_columns = [name for name in snapshots.columns if name != "html"]
    return with_computed_columns(snapshots, page=parse_pages(html)).select(
        *other_columns, "page.*"
    )


def get_latest_shop_pages(
    snapshots: DataFrame,
    parts: Sequence[str] = ALL_PARTS,
    selectors: Selectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Return the latest parsed snapshot for each URL."""
    return get_latest_records(
        parse_snapshots(snapshots, parts, selectors), ["url"], SAVE_ORDER
    )


def explode_categories(pages: DataFrame) -> DataFrame:
    """Return one row per category dropdown option. A page's first option means all categories."""
    options = pages.select(
        "url", "site", posexplode("categories").alias("pos", "category")
    )
    pos = col("pos")
    return options.select(
        "url",
        (pos + 1).alias("option_pos"),
        "site",
        "category",
        (pos > 0).alias("selectable"),
    )


def _numbered_links() -> Column:
    return transform(
        "links",
        lambda link, index: struct(
            link["name"].alias("link_name"),
            (index + 1).alias("link_pos"),
            concat("site", link["href"]).alias("link_url"),
        ),
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Return one row per link, concatenating ``site`` and ``href`` without URL resolution."""
    links = pages.select("url", inline(_numbered_links()))
    return links.select("url", "link_pos", "link_name", "link_url")


def deduplicated_links() -> Column:
    """Deduplicate a page's links by name, keeping the last URL and the first position."""

    def merge_links(first: Column, last: Column) -> Column:
        return struct(
            first["link_name"].alias("link_name"),
            last["link_url"].alias("link_url"),
            first["link_pos"].alias("first_pos"),
        )

    def deduplicate(sorted_links: Column) -> Column:
        def get_group_boundaries(offset: int) -> Column:
            def is_boundary(link: Column, index: Column) -> Column:
                return ~link["link_name"].eqNullSafe(
                    get(sorted_links, index + offset)["link_name"]
                )

            return F.filter(sorted_links, is_boundary)

        return zip_with(get_group_boundaries(-1), get_group_boundaries(1), merge_links)

    return bind(sort_array(_numbered_links()), deduplicate)


def explode_menu_links(pages: DataFrame) -> DataFrame:
    """Return one row per page and distinct link name."""
    return pages.select("url", inline(deduplicated_links()))


def explode_titles(pages: DataFrame) -> DataFrame:
    """Return one row per title on a page, including empty and duplicate titles."""
    titles = pages.select("url", posexplode("titles").alias("pos", "entry"))
    return titles.select("url", (col("pos") + 1).alias("title_pos"), "entry.*")


def distinct_product_titles() -> Column:
    """Return a page's distinct, non-empty titles."""
    return array_remove(array_distinct("titles.title"), "")
