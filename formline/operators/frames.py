"""Projections, filters and reshaping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, alias_columns
from formline.functions.dates import timestamp_ntz_literal
from formline.functions.numbers import finite_or_null, to_number, to_integer

MeasureBuilder = Callable[[str], Mapping[str, Column]]


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ValueError listing any required columns missing from `df`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection, so none is renamed twice. Missing columns are ignored."""
    return df.toDF(*[renames.get(name, name) for name in df.columns])


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into each filter that references it, which
    evaluates the expression again. Wrapping the column in a generator blocks that pushdown.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def coerce_numeric(
    df: DataFrame, columns: Iterable[str], whole: Iterable[str] = ()
) -> DataFrame:
    """Parse `columns` as doubles and `whole` as integers. Invalid values become null."""
    return df.withColumns(
        {name: to_number(name) for name in columns}
        | {name: to_integer(name) for name in whole}
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace infinities and NaN with null in the given numeric columns."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def split_by_time(
    df: DataFrame, timestamp_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows at or before the cutoff and rows after it, dropping null timestamps."""
    is_past = F.col(timestamp_col) <= timestamp_ntz_literal(cutoff)
    return df.filter(is_past), df.filter(~is_past)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(Column.__and__, [F.isnotnull(name) for name in columns])


def drop_unlabelled(df: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any target column."""
    return df.filter(all_not_null(targets))


def coalesce_columns(
    df: DataFrame, sources: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Set each named column to the first non-null value among its source columns."""
    return df.withColumns(
        {name: F.coalesce(*columns) for name, columns in sources.items()}
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row per distinct value of each column, with null in the others, in a single pass."""
    return (
        df.groupingSets([[name] for name in columns], *columns).count().select(*columns)
    )


def create_names_df(
    spark: SparkSession, names: Iterable[str], label: str = "name"
) -> DataFrame:
    """Create a row per name with a 0-based `position`, for outputs that list names with no data."""
    return spark.range(0, 1, 1, 1).select(
        F.posexplode(F.lit(list(names))).alias("position", label)
    )


def _records(label: str, names: Iterable[str], measures: MeasureBuilder) -> Column:
    return F.array(
        *[
            F.struct(F.lit(name).alias(label), *alias_columns(measures(name)))
            for name in names
        ]
    )


def unpivot_by_name(
    df: DataFrame,
    id_columns: Sequence[ColumnOrName],
    label: str,
    names: Iterable[str],
    values: MeasureBuilder,
) -> DataFrame:
    """Unpivot to one row per input row and name, with the name in `label` alongside its values."""
    return df.select(*id_columns, F.inline(_records(label, names, values)))


def aggregate_by_name(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    names: Iterable[str],
    measures: MeasureBuilder,
) -> DataFrame:
    """Return one row per group and name, containing that name's aggregates.

    Aggregates in wide format and unpivots only the result, so input rows are never exploded.
    """
    wide = df.groupBy(*keys).agg(_records(label, names, measures).alias("_records"))
    return wide.select(*keys, F.inline("_records"))
