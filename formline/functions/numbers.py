"""Parse numbers from scraped text. Missing values are always null, never NaN."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, as_column

# Spark's cast alone would also accept text such as "7d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"^\s*+[+-]?\d{1,18}\s*+\z"
_INFINITY_PATTERN = r"(?i)^\s*+[+-]?inf(?:inity)?\s*+\z"

# Dividing finite values by this factor prevents their sum from overflowing. It is a power
# of two, so scaling down and back up does not affect the precision of a mean.
HEADROOM = 2.0**64


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value as a double, replacing NaN and infinities with null.

    Modulo infinity preserves finite values and turns the rest into NaN. Unlike `when`, it
    references the value only once, so an expensive expression is not evaluated twice.
    """
    return F.nanvl(as_column(value) % math.inf, F.lit(None))


def to_number(text: ColumnOrName) -> Column:
    """Parse decimal text as a finite double, or return null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_integer(text: ColumnOrName) -> Column:
    """Parse text as a 32-bit integer, accepting forms like "7.0", or return null if it is invalid.

    The lambda also excludes the enclosing projection from whole-stage codegen, so it compiles to
    small methods. Fused with later operators, parsing a full row would be one method too large
    for the JVM to JIT-compile.
    """
    integral_values = F.filter(F.array(to_number(text)), lambda value: value % 1 == 0)
    return F.get(integral_values, 0).try_cast("int")


def strip_thousands_separators(text: ColumnOrName) -> Column:
    """Remove commas if the result is a valid number, otherwise return the text unchanged."""
    text = as_column(text)
    stripped = F.replace(text, F.lit(","))
    return F.when(
        text.contains(",") & to_number(stripped).isNotNull(), stripped
    ).otherwise(text)


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles, preserving nulls."""
    return F.array(*[F.col(name).cast("double") for name in columns])


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows where `condition` is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return F.sqrt(F.avg(value * value))


def is_non_constant(value: ColumnOrName) -> Column:
    """Aggregate function: check whether non-null values differ, without variance's rounding error."""
    return F.min(value) < F.max(value)


def inferred_type(text: ColumnOrName, missing_count: Column | None = None) -> Column:
    """Aggregate function: infer the narrowest type (empty, integer, double or string) for all values.

    An integer column with missing values is inferred as double. `missing_count` is the aggregate
    expression that counts them, and defaults to the null count.
    """
    text = as_column(text)
    missing_count = (
        F.count_if(text.isNull()) if missing_count is None else missing_count
    )
    return (
        F.when(F.count(text) == 0, "empty")
        .when(
            (missing_count == 0) & F.bool_and(text.rlike(_INTEGER_PATTERN)), "integer"
        )
        .when(
            F.bool_and(to_number(text).isNotNull() | text.rlike(_INFINITY_PATTERN)),
            "double",
        )
        .otherwise("string")
    )
