"""Check that each query with a DuckDB equivalent returns the same rows as its reference SQL."""

import importlib
import importlib.util

import pytest

from captionmill.queries import discover_queries
from tests.comparing import assert_matches_sql


def _find_queries_with_sql():
    for name, query in discover_queries().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            statement = getattr(
                importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
            )
            if statement:
                yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(_find_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
