"""Helpers for comparing query results, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from formline.schemas import TABLE_SCHEMAS
from formline.sql_definitions import load_sql_definition

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples."""
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def run_sql_definition(
    data_dir: str, name: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL definition in DuckDB against a data directory and return its schema and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(load_sql_definition(name))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types
        ]
        return (
            list(zip(relation.columns, spark_types, strict=True)),
            relation.fetchall(),
        )


def sql_records(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Run a SQL definition and return its rows as dictionaries."""
    schema, rows = run_sql_definition(data_dir, name)
    return [dict(zip(dict(schema), row, strict=True)) for row in rows]


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL definition's result."""
    expected_schema, expected_rows = run_sql_definition(data_dir, name)
    assert df.dtypes == expected_schema
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats may differ by up to ``tolerance``, relative or absolute.
    """
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: Sequence) -> tuple[str, list[float]]:
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_floats = [value for value in flattened if not isinstance(value, float)]
    return repr(non_floats), [value for value in flattened if isinstance(value, float)]


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return left == right
