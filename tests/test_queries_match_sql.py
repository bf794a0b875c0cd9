"""Compare each query with its reference SQL, where available, on both realistic and messy data."""

import importlib.util

import pytest

from copydesk.queries.index import discover_queries
from tests.compare import assert_results_equal, run_sql

QUERIES = discover_queries()


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), f"{query_name.upper()}_SQL", None
    )


@pytest.mark.parametrize("portal", ["small_portal", "messy_portal"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, query_results, name, portal):
    assert_results_equal(
        query_results[name, portal].result(),
        run_sql(request.getfixturevalue(portal), get_reference_sql(name)),
    )
