"""Verify that each built-in query with reference SQL returns exactly the same rows as that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from starwake import queries
from tests.support import assert_same_rows, get_data_dir, run_duckdb_sql


def get_query_sql_pairs():
    """Yield (name, (function, sql)) for each query function with a <NAME>_SQL constant."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and function.__module__ == module_info.name:
                yield name, (function, sql)


QUERIES = dict(get_query_sql_pairs())


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""
    data_dir = get_data_dir("sf0.01")

    def compare(query, sql):
        return assert_same_rows(query(spark, data_dir), run_duckdb_sql(data_dir, sql))

    selected = [
        item.callspec.id
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, *QUERIES[name]) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0
