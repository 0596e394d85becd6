"""Check queries with exact results against their SQL or pure-Python reference implementations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formline.catalog import get_named_queries
from formline.sql_definitions import list_sql_definitions
from tests.support import plain_ingest, plain_ratings
from tests.support.compare import assert_matches_sql, assert_same_rows

_REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_ingest, plain_ratings)
    for name in get_named_queries()
    if hasattr(module, name)
}
# The ratings solver converges to within 1e-6 points.
_TOLERANCES = {"adjusted_ratings": 1e-7}

QUERIES_WITH_REFERENCE = [
    name
    for name in get_named_queries()
    if name in (*_REFERENCE_IMPLEMENTATIONS, *list_sql_definitions())
]


def assert_matches_reference(result_df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the DataFrame matches the named query's reference result for a data directory."""
    if name in _REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(
            result_df,
            _REFERENCE_IMPLEMENTATIONS[name](data_dir),
            _TOLERANCES.get(name, 1e-9),
        )
    else:
        assert_matches_sql(result_df, data_dir, name)
