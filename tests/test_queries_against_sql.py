"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from renown.queries.index import get_all_queries
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
STATEMENTS = {
    name.lower(): statement
    for area in ("collection", "topic", "store", "dashboard", "training", "streams")
    for name, statement in vars(import_module(f"renown.queries.{area}_sql")).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, tables_dir), tables_dir, STATEMENTS[name]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
