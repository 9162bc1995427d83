"""Tests that each built-in query returns the same result as its reference SQL, where one is defined."""

import importlib
import importlib.util

import pytest

from almanark.queries.listing import all_queries
from tests.comparing import assert_table_equal, run_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_table_equal(
        query(spark, data_dir), run_sql(get_reference_sql(query), data_dir)
    )
