"""Compare every query that has reference SQL against DuckDB on three datasets.

The edge-case tables are read with the large-scale config and a non-UTC time zone.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgerwood.queries.catalog import all_queries
from ledgerwood.session import overridden
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import LARGE_SCALE_CONFIG, NEW_YORK_TZ_CONFIG, assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, tmp_path_factory):
    """Run the selected cases in a thread pool, since each mostly waits on Spark query planning."""
    data_dirs = {
        dataset: tmp_path_factory.mktemp(dataset) for dataset in ("odd", "empty")
    }
    write_edge_case_tables(data_dirs["odd"])
    write_empty_tables(data_dirs["empty"])
    data_dirs["sample"] = small_data

    def compare(name: str, tables: str) -> None:
        session = spark.newSession()
        data_dir = str(data_dirs[tables])
        with overridden(
            session, LARGE_SCALE_CONFIG | NEW_YORK_TZ_CONFIG if tables == "odd" else {}
        ):
            assert_matches_sql(
                QUERIES[name](session, data_dir), data_dir, get_reference_sql(name)
            )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, request, name, tables):
    comparisons[request.node.name].result()
