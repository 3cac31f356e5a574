"""Check that every query with reference SQL matches the DuckDB result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paylake.catalog import get_named_queries
from paylake.crosscheck import list_statement_names
from paylake.session import using_settings

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in (*QUERIES_WITH_SQL,)]

ORDERED_QUERIES = {
    "country_failure_ranking",
    "gold_counts",
}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def run(spark, request, cluster_settings):
    """Return a data directory and a future with each selected query's result on it.

    The queries run concurrently because each uses only one core on small data.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["run"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    settings = cluster_settings if request.param == "awkward_dir" else {}
    with using_settings(spark, settings), ThreadPoolExecutor(5) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
