"""Tests for quotas, the collection job and pagination token chains."""

from __future__ import annotations

import math
from itertools import groupby
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from renown.operators.harvest import (
    NO_QUOTAS,
    Quotas,
    collect_comments,
    get_known_country_hits,
)
from renown.operators.page_chains import summarize_page_chains
from renown.operators.responses import current_pages, get_latest_searches
from renown.operators.videos import find_nearby_videos
from renown.plans.collect import (
    SavedResponses,
    collect_and_publish,
    get_fetch_failure_table,
    publish,
)
from renown.queries import collection, collection_sql
from renown.queries.inputs import create_scratch_topic
from renown.sources.tables import read_table
from tests.builders import day, make_comment_page_response, make_search_response
from tests.odd_tables import COUNTRIES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_table,
    run_sql,
    override_session_settings,
)

QUOTA_STRATEGY = st.none() | st.integers(1, 30)


def apply_quotas_sequentially(tables_dir: str, quotas: Quotas) -> list[tuple]:
    """Compute the expected rows by applying the quotas to all comments in collection order."""
    sql = (
        f"SELECT product, country, video_rank, text FROM ({collection_sql.TAG_COMMENT_COUNTRY}) "
        "JOIN countries USING (country) "
        "ORDER BY product, country_ord, video_rank, page_no, item_pos"
    )
    selected: dict[str, list] = {}
    for (product, country, rank), rows in groupby(
        run_sql(tables_dir, sql)[1], lambda r: r[:3]
    ):
        comment_count = sum(
            row[0] == country for row in selected.setdefault(product, [])
        )
        within_video_quota = rank <= (quotas.videos_per_country or math.inf)
        if within_video_quota and comment_count < (
            quotas.comments_per_country or math.inf
        ):
            selected[product] += [(country, row[3]) for row in rows][
                : quotas.comments_per_video
            ]
    return [
        (product, seq, *row)
        for product, rows in selected.items()
        for seq, row in enumerate(rows)
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.builds(Quotas, QUOTA_STRATEGY, QUOTA_STRATEGY, QUOTA_STRATEGY))
@example(NO_QUOTAS)
@example(Quotas(2, None, 7))
@example(Quotas(None, 1500, None))
def test_quotas_match_sequential_reference(spark, odd_dir, quotas):
    responses = SavedResponses.in_folder(spark, odd_dir)
    hits_df = get_known_country_hits(
        get_latest_searches(responses.search_responses), responses.countries
    )
    fetches_df = responses.comment_pages
    comments_df = collect_comments(
        hits_df, current_pages(fetches_df), fetches_df, quotas
    )
    expected = apply_quotas_sequentially(odd_dir, quotas)
    assert_rows_equal(comments_df.select("product", "seq", "country", "text"), expected)


def test_retry_completes_partially_published_run(spark, odd_dir):
    responses = SavedResponses.in_folder(spark, odd_dir)
    topic = create_scratch_topic(spark)
    other_run_df = collect_and_publish(responses, topic, run_id=11)
    publish(other_run_df.filter("seq < 10"), topic, run_id=1)
    retried_df = collect_and_publish(responses, topic, run_id=1)
    columns = ["product", "run_id", "seq", "country", "updated_at", "text"]
    assert_matches_sql(
        retried_df.select(*columns), odd_dir, collection_sql.COLLECT_AND_PUBLISH
    )
    assert topic.read().count() == 2 * retried_df.count()


def test_new_run_does_not_read_files_from_earlier_runs(spark, odd_dir):
    responses = SavedResponses.in_folder(spark, odd_dir)
    topic = create_scratch_topic(spark)
    for run_id in (1, 2, 3):
        publish(read_table(spark, odd_dir, "stored_comments"), topic, run_id)
    # The earlier files are corrupted on purpose, so that opening any of them fails.
    for file in topic.read().inputFiles():
        Path(file.removeprefix("file:")).write_bytes(b"no longer a Parquet file")
    assert {
        row.run_id for row in collect_and_publish(responses, topic, run_id=4).collect()
    } == {4}


def test_collection_matches_sql_when_pages_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("renown.operators.harvest.MAX_BROADCAST_PAGES", 0)
    published_df = collection.collect_and_publish(spark, odd_dir)
    assert_matches_sql(published_df, odd_dir, collection_sql.COLLECT_AND_PUBLISH)


def test_collection_reports_fetch_failures_for_selected_products(spark, tmp_path):
    search_rows = [
        (
            1,
            "lamp",
            "Japan",
            day(0),
            make_search_response(["off", "cut", "a", "b", "c"]),
        ),
        (2, "lamp", "France", day(0), '{"items": ['),
        (3, "kettle", "Japan", day(0), make_search_response(["a", "elsewhere"])),
    ]
    bodies = {
        "a": make_comment_page_response("a" * 19),
        "b": make_comment_page_response("b" * 25),
        "c": make_comment_page_response("c"),
        "cut": "{",
    }
    page_rows = [
        (n, video_id, 1, None, day(0), bodies[video_id], None)
        for n, video_id in enumerate(bodies)
    ]
    page_rows += [(8, "off", 1, None, day(0), None, "commentsDisabled")]
    page_rows += [(9, "elsewhere", 1, None, day(0), None, "backendError")]
    responses = SavedResponses(
        make_table(spark, "search_responses", search_rows),
        make_table(spark, "comment_pages", page_rows),
        make_table(spark, "countries", COUNTRIES),
    )
    failure_table = get_fetch_failure_table(spark, str(tmp_path))
    products_df = spark.createDataFrame([("lamp",)], "product string")
    comments_df = collect_and_publish(
        responses, create_scratch_topic(spark), 4, products_df, problems=failure_table
    )
    assert_rows_equal(comments_df.select("seq", "text"), enumerate("a" * 19 + "b" * 20))
    assert_rows_equal(
        failure_table.read(),
        [
            ("unreadable search", "lamp", "France", None, None),
            ("unreadable page", None, None, "cut", 1),
            ("comments disabled", None, None, "off", 1),
        ],
    )


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_duplicate_keys_and_trailing_content_parse_consistently(spark, allowed):
    # Synthetic response bodies, some deliberately malformed.
    valid_body = make_search_response(["v", None, "w"])
    expected_by_body = {
        '{"items": [], ' + valid_body[1:]: ["v", None, "w"],
        '{"etag": "a", "etag": "b", ' + valid_body[1:]: ["v", None, "w"],
        '{"a": 1, "a": 2, "items": [7, {"id": []}, {"id": {"videoId": "v"}}]}': [
            None,
            None,
            "v",
        ],
        '{"a": 1, "a": 2, "items": {"id": {"videoId": "v"}}}': None,
        valid_body + ",{}] junk": None,
    }
    rows = [(n, body, "Japan", day(0), body) for n, body in enumerate(expected_by_body)]
    page = (
        1,
        "v",
        1,
        None,
        day(0),
        '{"etag": 1, "etag": 2, ' + make_comment_page_response("x", "t")[1:],
        None,
    )
    with override_session_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": allowed}
    ):
        searches_df = get_latest_searches(make_table(spark, "search_responses", rows))
        assert_rows_equal(
            searches_df.select("product", "video_ids"), expected_by_body.items()
        )
        pages_df = current_pages(make_table(spark, "comment_pages", [page]))
        assert_rows_equal(
            pages_df.select("next_token", "comments.text"), [("t", ["x"])]
        )


def test_summarizes_long_and_out_of_order_page_chains(spark):
    def make_chain(
        video_id: str, page_order: list[int], last_token: str | None
    ) -> list[tuple]:
        next_tokens = [f"t{page_no}" for page_no in page_order[1:]] + [last_token]
        return [
            (
                page_no,
                video_id,
                page_no,
                f"t{page_no}",
                day(0),
                make_comment_page_response("xy", token),
                None,
            )
            for page_no, token in zip(page_order, next_tokens)
        ]

    fetches = make_chain("straight", list(range(1, 9_001)), None)
    fetches += make_chain("backwards", [1, *range(70, 1, -1)], "t40")
    fetches += make_chain("early", [0, 1, 2], "t0") + make_chain(
        "headless", [2, 3], None
    )
    assert_rows_equal(
        summarize_page_chains(
            current_pages(make_table(spark, "comment_pages", fetches))
        ),
        [
            ("straight", "complete", 9_000, 18_000, None),
            ("backwards", "loop", 70, 140, "t40"),
            ("early", "loop", 3, 6, "t1"),
            ("headless", "broken", 0, 0, None),
        ],
    )


def test_search_radius_applies_across_latitude_bands_and_date_line(spark, odd_dir):
    locations = {
        "99 km": (49.75, 2.35),
        "101 km": (47.951, 2.35),
        "across": (-17.0, -179.5),
    }
    videos_df = make_table(
        spark,
        "videos",
        [(name, "t", *coords, 1.0) for name, coords in locations.items()],
    )
    nearby_df = find_nearby_videos(videos_df, read_table(spark, odd_dir, "countries"))
    assert_rows_equal(
        nearby_df.select("country", "video_id"),
        [("France", "99 km"), ("Dateline", "across")],
    )
