"""Key-based deduplication and lookup joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, as_column, alias_columns
from formline.operators.frames import rename_columns


def nulls_last_sort_keys(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Build sort keys that put nulls last inside a struct, where they sort first by default."""
    return [
        sort_key
        for column in map(as_column, order_by)
        for sort_key in (column.isNull(), column)
    ]


def dedup_keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the last row per key by `order_by`, with nulls sorting first. Null keys compare equal.

    `aggregates` are computed over all rows of the key and replace columns of the same name.
    Partial aggregation runs before the shuffle, so heavily duplicated keys do not cause skew.
    """
    aggregates = aggregates or {}
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    deduplicated = df.groupBy(*keys).agg(
        last_row.alias("_last"), *alias_columns(aggregates)
    )
    return deduplicated.select(*keys, "_last.*", *aggregates)


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed keys on the left side.

    Spark broadcasts the right side if it is small enough, and shuffles both sides otherwise. AQE
    only splits a skewed partition when both sides come directly from a shuffle, which an
    aggregated right side does not. Adding the keys' hash to the join condition forces that shuffle.
    """
    right_keys = {name: f"_right_{name}" for name in keys}
    equal = F.equal_null if nulls_equal else lambda a, b: a == b
    conditions = [
        F.xxhash64(*right_keys) == F.xxhash64(*right_keys.values()),
        *[
            equal(F.col(name), F.col(right_name))
            for name, right_name in right_keys.items()
        ],
    ]
    _require_same_types(left, right, keys)
    return left.join(rename_columns(right, right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched join key types, which hash differently and would silently fail to match."""
    for name in keys:
        left_type, right_type = (
            df.schema[name].dataType.simpleString() for df in (left, right)
        )
        if left_type != right_type:
            raise TypeError(
                f"lookup key {name} is {left_type} on the left but {right_type} on the right"
            )


def with_uniqueness_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy assertion that fails on a duplicate key and reports it.

    The check is part of the query plan and needs no extra shuffle after grouping by the same keys.
    """
    error_message = F.concat(
        F.lit("lookup side repeats the key "), F.to_json(F.struct(*keys))
    )
    counted = df.withColumn("_copies", F.count("*").over(Window.partitionBy(*keys)))
    return counted.filter(
        F.assert_true(F.col("_copies") == 1, error_message).isNull()
    ).drop("_copies")


def join_many_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `lookup`, raising eagerly if the right side has any duplicate key, matched or not."""
    key_counts = right.groupBy(*keys).agg(F.count("*").alias("_copies"))
    duplicate_key = key_counts.filter(F.col("_copies") > 1).select(*keys).first()
    if duplicate_key is not None:
        raise ValueError(f"lookup side repeats the key {duplicate_key.asDict()}")
    return lookup(left, right, keys)
