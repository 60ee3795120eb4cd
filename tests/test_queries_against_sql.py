"""Check that each query returns the same rows as its reference SQL, where one is defined."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tickwright.queries.index import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
DISPLAY_ORDER = {
    "price_series": ["time", "metric"],
    "moving_average_series": ["time", "metric"],
    "movers_table": ["direction", "rank"],
    "spike_counts": ["spike_count", "symbol"],
    "symbol_list": ["__value"],
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Return a function that fetches the query result for a test.

    A single small query leaves cores idle, so queries on the same dataset run concurrently.
    """
    futures = {}

    def get_result(test_item, input_dir):
        def get_batch_key(item):
            return item.originalname, item.callspec.params.get("data_dir")

        if test_item not in futures:
            module_items = [
                item for item in request.session.items if item.path == test_item.path
            ]
            with ThreadPoolExecutor(4) as pool:
                for item in (
                    item
                    for item in module_items
                    if get_batch_key(item) == get_batch_key(test_item)
                ):
                    query = QUERIES[item.callspec.params["name"]]
                    futures[item] = pool.submit(
                        lambda query=query: query(spark, input_dir).toArrow()
                    )
        return futures[test_item].result()

    return get_result


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, request, data_dir, name):
    actual = results(request.node, data_dir)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)
    if sort_columns := DISPLAY_ORDER.get(name):
        assert (
            actual.select(sort_columns).to_pylist()
            == expected.select(sort_columns).to_pylist()
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, request, empty_dir, name):
    fixed_row_counts = {"quality_report": 14, "full_refresh_run": 13, "raw_count": 1}
    assert results(request.node, empty_dir).num_rows == fixed_row_counts.get(name, 0)
