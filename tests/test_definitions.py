"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from tests.compare import assert_matches_sql
from tests.concurrency import submit_selected_cases
from thermotide.plans.catalog import get_all_queries, get_sql_definition

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    yield from submit_selected_cases(
        request, lambda name: QUERIES_WITH_SQL[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(name, results, data_dir):
    assert_matches_sql(
        results[name].result(), get_sql_definition(QUERIES_WITH_SQL[name]), data_dir
    )
