"""Compare every built-in query that has an exact result with its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from smeltery.jobs.table_checks import TableChecksError
from smeltery.plans.catalog import discover_queries
from tests.support import assert_rows_equal, run_duckdb_query

QUERIES = discover_queries()
SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
# These queries have more than one valid result; `test_estimates` checks their invariants.
QUERIES_WITHOUT_EXACT_RESULTS = {
    "approx_active_customers",
    "approx_rfm_scores",
    "cluster_orders_table",
    "customer_clusters",
    "preview_order_files",
    "repeat_purchase_model",
    "stream_approx_users",
}


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Yield futures keyed by selected test case. These small queries are latency-bound, so they run concurrently."""

    def run_query(name, extract):
        return QUERIES[name](spark.newSession(), str(extracts[extract])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["extract"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_exact_query_has_reference_sql():
    assert {
        name for name, sql in SQL.items() if sql is None
    } == QUERIES_WITHOUT_EXACT_RESULTS


@pytest.mark.parametrize("extract", ["shop", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(results, extracts, name, extract):
    future = results[name, extract]
    if (name, extract) == ("run_end_to_end", "empty"):
        with pytest.raises(TableChecksError, match="silver_not_empty"):
            future.result()
    elif name in QUERIES_WITHOUT_EXACT_RESULTS:
        assert (future.result().num_rows == 0) == (extract == "empty")
    else:
        expected = run_duckdb_query(SQL[name], extracts[extract])
        assert future.result().column_names == expected.column_names
        assert_rows_equal(future.result(), expected)
