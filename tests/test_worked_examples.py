"""Test reports on small synthetic datasets against manually calculated results."""

from __future__ import annotations

import math
from datetime import timedelta

from renown.operators import harvest, metrics, records, reports
from renown.operators.requests import summarize_request_outcomes
from renown.operators.responses import current_pages, get_latest_searches
from renown.plans.history import VerdictHistory
from renown.queries.inputs import load_lexicon_scorer
from tests.builders import day, make_comment_page_response, record, make_search_response
from tests.odd_tables import COUNTRIES
from tests.support import assert_rows_equal, make_table

JAPAN_THEN_FRANCE = [("Japan", 1, 0.0, 0.0), ("France", 2, 0.0, 0.0)]


def test_every_request_has_one_outcome(spark):
    def make_request(
        status: str, seconds: int | None, product: str | None = "lamp"
    ) -> tuple:
        return (
            0,
            product,
            None,
            day(0),
            status,
            seconds and day(0) + timedelta(seconds=seconds),
        )

    rows = [make_request("success", seconds) for seconds in (1, 450, 451, None)]
    rows += [
        make_request("failed", 5),
        make_request("failed", None),
        make_request("success", 1, product=None),
    ]
    rows += [
        make_request("queued", None),
        make_request("running", None),
        make_request("running", None),
    ]
    outcomes_df = summarize_request_outcomes(
        make_table(spark, "product_requests", rows)
    )
    assert_rows_equal(outcomes_df, [(day(0).date(), 9, 2, 1, 1, 2, 3)])


def test_detects_changed_added_and_removed_verdicts(spark):
    schema = "product string, country string, pos_count bigint, neg_count bigint"
    old = [
        ("a", "Japan", 2, 1),
        ("a", "France", 0, 3),
        ("b", "Japan", 1, 0),
        ("c", "Japan", 1, 0),
    ]
    new = [
        ("a", "Japan", 1, 1),
        ("a", "France", 0, 1),
        ("b", "France", 4, 0),
        ("d", "Japan", 1, 0),
    ]
    count_dfs = (spark.createDataFrame(rows, schema) for rows in (old, new))
    assert_rows_equal(
        reports.find_verdict_changes(
            *count_dfs, make_table(spark, "countries", COUNTRIES)
        ),
        [
            ("a", "Japan", "green", "red", 2, 1, 1, 1),
            ("b", "Japan", "green", None, 1, 0, 0, 0),
            ("b", "France", None, "green", 0, 0, 4, 0),
        ],
    )


def test_verdict_history_handles_late_and_duplicate_runs(spark, odd_dir, tmp_path):
    text_by_run = {1: "good", 5: "good", 6: "bad", 7: "good", 20: "good"}
    record_by_run = {
        run: record(run, "lamp", run, 0, text) for run, text in text_by_run.items()
    }
    record_by_run[9] = record(9, "lamp", 9, 0, "good", country="Atlantis")
    history = VerdictHistory(spark, str(tmp_path), 3)
    scorer = load_lexicon_scorer(spark, odd_dir)
    for batch in ([1, 7, 20], [9, 6], [5, 7]):
        topic_df = make_table(
            spark, "topic_records", [record_by_run[run] for run in batch]
        )
        scored_df = scorer.score(
            records.get_valid_comments(records.decode_records(topic_df))
        )
        history.add(scored_df, make_table(spark, "countries", COUNTRIES))
    periods = [
        (1, 5, 2, "green", False),
        (6, 6, 1, "red", False),
        (7, 7, 1, "green", False),
    ]
    periods.append((20, 20, 1, "green", True))
    assert_rows_equal(
        history.periods(), [("lamp", "France", *period) for period in periods]
    )


def test_delivery_audit_counts_every_fault_type(spark):
    messages = [(0, "a"), (0, "a"), (1, "b"), (1, "changed"), (4, "e")]
    rows = [
        record(offset, "lamp", 7, seq, text)
        for offset, (seq, text) in enumerate(messages)
    ]
    rows.append((*record(9, "lamp", 7, 2, "c")[:-1], b"{"))
    decoded_df = records.decode_records(make_table(spark, "topic_records", rows))
    assert_rows_equal(
        records.audit_deliveries(decoded_df), [("lamp", 7, 6, 1, 3, 2, 1, 2)]
    )


def saved_harvest(spark):
    """Build the searches, comment pages and countries DataFrames for a sample harvest.

    Japan's search returns videos a, b, c and d, with 19, 30, 5 and 7 comments respectively.
    France's search returns only b and d.
    """
    videos_by_country = {"Japan": "abcd", "France": "bd"}
    comment_counts = {"a": 19, "b": 30, "c": 5, "d": 7}
    search_rows = [
        (0, "lamp", country, day(0), make_search_response(ids))
        for country, ids in videos_by_country.items()
    ]
    page_rows = [
        (n, video, 1, None, day(0), make_comment_page_response("x" * n), None)
        for video, n in comment_counts.items()
    ]
    return (
        get_latest_searches(make_table(spark, "search_responses", search_rows)),
        current_pages(make_table(spark, "comment_pages", page_rows)),
        make_table(spark, "countries", JAPAN_THEN_FRANCE),
    )


def test_quota_funnel_counts_remaining_comments_at_each_stage(spark):
    funnel_df = harvest.compute_quota_funnel(
        *saved_harvest(spark), harvest.Quotas(3, 20, 20), budget=50
    )
    expected_counts = [("Japan", 61, 54, 44, 39, 39), ("France", 37, 37, 27, 20, 11)]
    assert_rows_equal(funnel_df, [("lamp", *counts) for counts in expected_counts])


def test_country_overlap_counts_shared_videos_and_comments(spark):
    searches_df, pages_df, countries_df = saved_harvest(spark)
    overlap_df = harvest.compute_country_overlap(
        harvest.get_known_country_hits(searches_df, countries_df), pages_df
    )
    assert_rows_equal(overlap_df, [("lamp", "Japan", "France", 2, 37)])


def test_cumulative_share_excludes_invalid_timestamps(spark):
    comments = [
        ("2024-01-31", 1),
        ("2024-03-01", 0),
        ("2024-03-02", 0),
        ("2024-03-03", None),
    ]
    rows = [
        ("lamp", 0, "", None, f"{date}T23:59:59Z", sentiment)
        for date, sentiment in comments
    ]
    rows.append(("lamp", 0, "", None, "2024-02-30T00:00:00Z", 1))
    expected_months = [
        ("2024-01", 1, 1, 0, 1.0),
        ("2024-03", 3, 0, 2, 1 / 3),
        (None, 1, 1, 0, None),
    ]
    trend_df = reports.compute_monthly_trend(make_table(spark, "stored_comments", rows))
    assert_rows_equal(trend_df, [("lamp", *month) for month in expected_months])


def test_computes_accuracy_loss_precision_and_recall(spark):
    last_epoch = [
        ([0, 2], 1),
        ([1, 1], 1),
        ([3, 2], 0),
        ([0, math.nan], 0),
        ([0, 1], 7),
    ]
    rows = [(0, "net", 2, None, *example) for example in last_epoch] + [
        (0, "net", 1, None, [0, 1], 0)
    ]
    model_io_df = make_table(spark, "model_io", rows)
    loss = (math.log1p(math.exp(-2)) + math.log(2) + math.log1p(math.exp(-1))) / 3
    expected_metrics = [
        ("net", 1, 1, 0, 0, 0.0, math.log1p(math.e)),
        ("net", 2, 3, 2, 2, 2 / 3, loss),
    ]
    assert_rows_equal(metrics.compute_epoch_metrics(model_io_df), expected_metrics)
    expected_report = [
        ("net", 0, 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("net", 1, 2, 1, 1, 1.0, 0.5, 2 / 3),
    ]
    assert_rows_equal(metrics.build_classification_report(model_io_df), expected_report)
