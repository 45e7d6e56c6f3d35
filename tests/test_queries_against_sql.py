"""Compare every query that has a SQL equivalent against that SQL on each test dataset."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyframe import jobs, plans
from tests.support import assert_same_rows, assert_scalable_plan


def discover_sql_query_pairs():
    """Pair each ``*_sql`` module's constants with same-named queries in its sibling module."""
    for package in (plans, jobs):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                query_module = importlib.import_module(
                    module_info.name.removesuffix("_sql")
                )
                for name, statement in vars(
                    importlib.import_module(module_info.name)
                ).items():
                    query = getattr(query_module, name.lower(), None)
                    if name.isupper() and "data_dir" in getattr(
                        query, "__annotations__", {}
                    ):
                        yield pytest.param(query, statement, id=name.lower())


@pytest.fixture(scope="module")
def results(request, tables):
    """Yield a future per selected query. Small queries mostly wait, so a few run concurrently."""
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in test_items)

    def run_query(query):
        df = query(tables.spark, tables.folder)
        return df, df.collect()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(discover_sql_query_pairs()))
def test_query_matches_reference_sql(tables, results, query, statement):
    df, rows = results[query].result()
    expected = tables.duckdb.sql(statement)
    assert df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert_scalable_plan(df)
