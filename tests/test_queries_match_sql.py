"""Check that each query with a DuckDB reference statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from lossrun.cli import get_available_queries
from tests.support import assert_same_table, run_sql

QUERIES = get_available_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def folders(small_tables, awkward_tables):
    return {"small": small_tables, "awkward": awkward_tables}


@pytest.fixture(scope="module")
def answers(spark, request, folders):
    """Run the selected queries concurrently, since on small tables they are mostly idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            item: pool.submit(run_query, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(request, answers, folders, name, tables):
    assert_same_table(
        answers[request.node].result(), run_sql(STATEMENTS[name], folders[tables])
    )
