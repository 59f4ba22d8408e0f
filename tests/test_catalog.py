"""Tests that apply to every query in the catalog."""

from collections.abc import Iterator
from concurrent.futures import Future
from pathlib import Path

import pytest

from tests.concurrency import submit_selected_cases
from tests.rows import write_data_dir
from thermotide.plans.catalog import get_all_queries

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    empty_dir = write_data_dir(tmp_path_factory.mktemp("empty"))
    yield from submit_selected_cases(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(name, results):
    assert results[name].result() == []


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
