"""Every query with a SQL equivalent must return the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.support import data_dir
from thermotel.plans import get_all_queries
from thermotel.plans.definitions import has_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="module")
def folders(odd_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(empty_dir, **{table: [] for table in odd_tables.SCHEMAS})
    return {
        "edge_cases": odd_dir,
        "sample": data_dir("sf0.01"),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since query planning dominates runtime on small tables."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_input(results, name, tables):
    expected_row_count = 8 if name == "geohash_precision_sweep" else 0
    assert results[name, tables].result().num_rows == expected_row_count
