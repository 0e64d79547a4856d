"""Tests for shop page parsing and catalog builds, checked against a reference crawler."""

from __future__ import annotations

import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import dayofmonth

from renown.functions.markup import Selectors, ShopPage
from renown.plans.catalog import ListingTable, build_catalog
from renown.queries import catalog
from renown.sources.tables import read_table
from tests.brute_force import ReferenceShopCrawler
from tests.builders import (
    make_category_select,
    day,
    make_grid_title,
    make_link_item,
    make_list_title,
)
from tests.support import assert_rows_equal, make_table, read_table_rows


@pytest.fixture(scope="module")
def shops(tables_dir) -> ReferenceShopCrawler:
    return ReferenceShopCrawler(tables_dir)


def expected_listing(crawler: ReferenceShopCrawler) -> list[tuple]:
    fetch_times = defaultdict(list)
    for snapshot in crawler.saves:
        for title in snapshot.products:
            fetch_times[snapshot.url, title].append(snapshot.fetched_at)
    return [
        (
            url,
            title,
            min(times),
            max(times),
            len(times),
            title in crawler.at(url).products,
        )
        for (url, title), times in fetch_times.items()
    ]


def test_categories(spark, tables_dir, shops):
    expected = [
        (url, position, page.site, name, position > 1)
        for url, page in shops.current.items()
        for position, name in enumerate(page.categories, 1)
    ]
    assert_rows_equal(catalog.extract_categories(spark, tables_dir), expected)


def test_links_and_menus(spark, tables_dir, shops):
    links, menus = [], []
    for url, page in shops.current.items():
        names = [name for name, _ in page.links]
        links += [(url, position, *link) for position, link in enumerate(page.links, 1)]
        menus += [
            (url, name, link, names.index(name) + 1) for name, link in page.menu.items()
        ]
    assert_rows_equal(catalog.extract_category_links(spark, tables_dir), links)
    assert_rows_equal(catalog.dedupe_links(spark, tables_dir), menus)


def test_titles(spark, tables_dir, shops):
    expected = [
        (url, position, *title)
        for url, page in shops.current.items()
        for position, title in enumerate(page.titles, 1)
    ]
    assert_rows_equal(catalog.extract_product_titles(spark, tables_dir), expected)


def test_landing_pages(spark, tables_dir, shops):
    expected = [(*landing, shops.at(landing[2]).save_id) for landing in shops.landings]
    assert_rows_equal(catalog.category_page_lookup(spark, tables_dir), expected)


def test_menu_paths_and_catalog(spark, tables_dir, shops):
    assert shops.catalog()
    assert_rows_equal(catalog.catalog_hierarchy(spark, tables_dir), shops.paths())
    assert_rows_equal(catalog.catalog_build(spark, tables_dir), shops.catalog())


def test_sidebar_filter(spark, tables_dir, shops):
    selections = {row: (row[1], row[2], row[4]) for row in shops.catalog()}
    counts = Counter(selections.values())
    most_common = min(counts, key=lambda selection: (-counts[selection], selection))
    expected = [("kettle", *row) for row in selections]
    expected += [
        ("", *row) for row, selection in selections.items() if selection == most_common
    ]
    assert_rows_equal(catalog.filter_catalog(spark, tables_dir), expected)


def test_category_reputation(spark, tables_dir, shops):
    sentiments = defaultdict(list)
    products_by_group = defaultdict(set)
    for row in read_table_rows(tables_dir, "stored_comments"):
        sentiments[row["product"]].append(row["sentiment"])
    for site, category, subcategory, _, product in shops.catalog():
        products_by_group[site, category, subcategory].add(product)
        products_by_group[site, category, None].add(product)
    expected = []
    for group, products in products_by_group.items():
        rated = products & sentiments.keys()
        counts = Counter(
            sentiment for product in rated for sentiment in sentiments[product]
        )
        color = ("green" if counts[1] > counts[0] else "red") if rated else None
        totals = len(products), len(rated), counts.total()
        expected.append((*group, *totals, counts[1], counts[0], color))
    assert_rows_equal(catalog.category_reputation(spark, tables_dir), expected)


def test_crawl(spark, tables_dir, shops):
    expected = [
        (*key, hops, key[2] in shops.current) for key, hops in shops.crawl().items()
    ]
    assert_rows_equal(catalog.catalog_crawl(spark, tables_dir), expected)


def test_deep_products(spark, tables_dir, shops):
    depths = defaultdict(list)
    for (site, category, url), hops in shops.crawl().items():
        for product in () if shops.at(url).menu else shops.at(url).products:
            depths[site, category, product].append(hops)
    in_menu = {
        (site, category, product) for site, category, _, _, product in shops.catalog()
    }
    expected = [
        (*key, min(hops), len(hops), key in in_menu) for key, hops in depths.items()
    ]
    assert_rows_equal(catalog.catalog_deep_products(spark, tables_dir), expected)


def test_listing(spark, tables_dir, shops):
    assert_rows_equal(
        catalog.catalog_listing_merge(spark, tables_dir), expected_listing(shops)
    )


def test_listing_merges_late_overlapping_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    snapshots_df = read_table(spark, odd_dir, "catalog_pages")
    listing = ListingTable(spark, str(tmp_path), compact_after=3)
    for days in ([3], [2, 3], [1], [1]):
        listing.merge(snapshots_df.filter(dayofmonth("fetched_at").isin(days)))
    assert_rows_equal(listing.read(), expected_listing(ReferenceShopCrawler(odd_dir)))


def test_catalog_accepts_custom_selectors_and_is_overwritten_on_rerun(spark, tmp_path):
    site = "https://shop.example"
    pages = {
        "/": '<select id="box"><option>All<option>Home</select>',
        "/home": '<li class="sub"><a href="/tea"><span dir="auto">Tea</span></a></li>',
        "/tea": '<span class="tile">Kettle</span>',
    }
    rows = [
        (n, site + path, site, day(0), html)
        for n, (path, html) in enumerate(pages.items())
    ]
    snapshots_df = make_table(spark, "catalog_pages", rows)
    urls_df = make_table(spark, "category_urls", [(site, "Home", f"{site}/home")])
    catalog_df = build_catalog(
        snapshots_df, urls_df, str(tmp_path), Selectors("box", "sub", "tile", "row")
    )
    assert_rows_equal(catalog_df, [(site, "Home", "Tea", None, "Kettle")])
    assert_rows_equal(build_catalog(snapshots_df, urls_df, str(tmp_path)), [])


@pytest.mark.parametrize(
    ("html", "titles"),
    [
        (make_grid_title("Blue <b>Kettle</b>"), ["BlueKettle"]),
        (make_grid_title("1 < 2 &amp; 3&nbsp;"), ["1 < 2 & 3"]),
        (make_grid_title("a <!-- note --> b<br>c<script>x</script>"), ["abc"]),
        (make_grid_title("\x1fkept\x1f"), ["\x1fkept\x1f"]),
        (make_list_title("row") + make_grid_title(""), [""]),
        (
            f"<!--{make_grid_title('a')}--><script>'{make_grid_title('b')}'</script>{make_list_title('c')}",
            ["c"],
        ),
        (f"<![odd]><![ ]></div>{make_grid_title('after')}", ["after"]),
        (
            f"<div>{make_grid_title('open').removesuffix('</span>')}</div>outside",
            ["open"],
        ),
        (make_grid_title("cut off").removesuffix("</span>"), ["cut off"]),
    ],
)
def test_extracts_titles_from_malformed_html(html, titles):
    assert [entry["title"] for entry in ShopPage(html).titles()] == titles


def test_character_references_may_have_any_number_of_digits():
    page = ShopPage(make_grid_title(f"&#{'0' * 5_000}65;&#{'1' * 5_000};"))
    assert [entry["title"] for entry in page.titles()] == ["A\N{REPLACEMENT CHARACTER}"]


def test_only_first_category_dropdown_is_parsed():
    page = ShopPage(
        make_category_select(["\n&nbsp; A\t B "]) + make_category_select(["C"])
    )
    assert page.categories() == ["All", "  A B"]


def test_parses_nested_and_unclosed_link_items():
    unclosed = make_link_item("A", "/a?x=1&amp;y=2").removesuffix("</li>")
    without_label = unclosed.replace(' dir="auto"', "")
    page = ShopPage(
        f"<ul>{without_label}{unclosed}<ul>{make_link_item('B', '')}</ul></ul>"
    )
    assert page.links() == [
        {"name": "A", "href": "/a?x=1&y=2"},
        {"name": "B", "href": ""},
    ]


def test_optgroup_closes_preceding_option():
    html = '<select id="searchDropdownBox"><option>All<optgroup><option>B<option>C</optgroup>'
    assert ShopPage(html).categories() == ["All", "B", "C"]


def test_unclosed_items_and_unmatched_end_tags_parse_in_linear_time():
    unclosed = make_link_item("A", "/a").partition("</span>")[0] + "</div>"
    start = time.process_time()
    assert ShopPage(unclosed * 40_000).links() == [{"name": "A", "href": "/a"}] * 40_000
    assert time.process_time() - start < 30
