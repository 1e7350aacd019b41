"""Tests that every query with a SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stallbook import queries
from stallbook.definitions import get_sql_definition
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    name for name in queries.__all__ if get_sql_definition(getattr(queries, name))
]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare_with_sql(query_name: str, input_dir: str) -> None:
        query = getattr(queries, query_name)
        assert_matches_sql(
            query(spark, input_dir), input_dir, get_sql_definition(query)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
