"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

from renown.llm import queries
from renown.llm.url_filter import MAX_RULE_CHARS, RULE_SCHEMA, classify_urls
from renown.sources.scratch import materialize
from renown.sources.tables import table_path
from tests.llm.corpus import make_df
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    override_session_settings,
)

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [tuple(rule.values()) for rule in queries.URL_RULES]


def run_url_filter(spark, pages, rules, **options):
    return classify_urls(
        make_df(spark, PAGES_SCHEMA, pages),
        make_df(spark, RULE_SCHEMA, rules),
        **options,
    )


def test_url_parsing_and_rule_precedence(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "HTTP://A.Example.ORG/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/\ny://org/": ("É.com", "/de/\ny://org/", "com/de/", "block"),
        "file:///de/": ("", "/de/", None, "allow"),
        f"a://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    expected = [(n, *result) for n, result in enumerate(cases.values())]
    assert_rows_equal(run_url_filter(spark, enumerate(cases), RULES), expected)


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(900)
    ]
    url_parts = [generate_host_and_path() for _ in range(600)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((n, host, path, rule, verdict))
    pages = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)]
    assert_rows_equal(
        run_url_filter(spark, pages, rules, default="block", prefix_bytes=1), expected
    )


def test_handles_duplicate_rows_edge_case_rules_and_empty_inputs(spark):
    pages = [(1, "a://x.net/p"), (1, "a://x.net/p"), (None, "a://net"), (None, None)]
    rules = [
        ("allow", "NET", None),
        ("block", "net", ""),
        ("maybe", "x.net", "/"),
        (None,) * 3,
    ]
    blocked = [(1, "x.net", "/p", "net", "block")] * 2 + [
        (None, "net", "", "net", "block")
    ]
    assert_rows_equal(
        run_url_filter(spark, pages, rules), [*blocked, (None, "", "", None, "allow")]
    )
    assert_rows_equal(
        run_url_filter(spark, pages, []).select("rule", "verdict"),
        [(None, "allow")] * 4,
    )
    assert run_url_filter(spark, [], rules).isEmpty()


def test_duplicate_rows_are_spread_across_partitions(spark):
    pages_df = spark.range(8_000, numPartitions=8).selectExpr(
        "1L page_id", "'a://x.com/de/' url"
    )
    with override_session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        verdicts_df = classify_urls(
            materialize(pages_df), make_df(spark, RULE_SCHEMA, RULES)
        )
        rows = verdicts_df.selectExpr("verdict", "spark_partition_id() task").collect()
    assert [row.verdict for row in rows] == ["block"] * 8_000
    assert len({row.task for row in rows}) > 1


def test_rejects_rule_exceeding_max_length(spark):
    with pytest.raises(Exception, match="at most"):
        run_url_filter(spark, [], [("block", "net", "/" * MAX_RULE_CHARS)])


def test_query_matches_reference_sql_and_runs_in_jvm(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, "pages")).create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_rows_equal(verdicts_df, expected)
    plan = get_executed_plan(verdicts_df)
    assert "ReadSchema: struct<page_id:bigint,url:string>" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
