"""Helpers for converting, aliasing and combining columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def elements(array_name: str, names: Iterable[str]) -> list[Column]:
    """Unpack an array column by position into columns with the given names."""
    column = F.col(array_name)
    return [column[index].alias(name) for index, name in enumerate(names)]


def constant(value: list, data_type: str) -> Column:
    """Encode a nested list as a single literal. `F.lit` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(Column.__or__, conditions)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving their order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def binary_search_last_true(
    limit: int, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest integer up to `limit` that satisfies `predicate`, or 0 if none.

    The predicate must be monotonic: true from 1 up to some value, and false or null above it.
    """
    strides = F.lit([2**power for power in reversed(range(limit.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(predicate(acc + stride), acc + stride).otherwise(
            acc
        ),
    )
