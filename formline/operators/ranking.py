"""Sorting, numbering and ranking without moving a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.operators.sequences import scan_in_order


def sort_nulls_last(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, where Spark's default would put them first."""
    return df.orderBy(*map(F.asc_nulls_last, order_by))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a consecutive 1-based row number per key, ascending by `order_by` with nulls last."""
    counted = scan_in_order(df, keys, order_by, totals={name: F.count("*")})
    return counted.withColumn(name, F.col(name) + 1)


def rank_by_metric(
    df: DataFrame, metric: str, tie_breaker: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `position` within its group, descending by `metric` with nulls last."""
    negated = df.withColumn("_reversed", -F.col(metric))
    return with_row_number(negated, keys, ["_reversed", tie_breaker]).drop("_reversed")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key with their 1-based `position`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def preview(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first `count` rows by `order_by`, with a leading 1-based `position` column."""
    position = F.row_number().over(Window.orderBy(*map(F.asc_nulls_last, order_by)))
    return (
        sort_nulls_last(df, order_by)
        .limit(count)
        .select(position.alias("position"), "*")
    )


def build_category_codes(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null `value` of a column with its 0-based rank as `code`."""
    values = df.select(F.col(column).alias("value")).dropna().distinct()
    ranked = with_row_number(values, [], ["value"])
    return ranked.select("value", (F.col("position") - 1).cast("int").alias("code"))
