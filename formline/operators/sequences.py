"""Ordered window functions that stay parallel under key skew.

A Spark window sends all rows of a key to one task. Here a key with too many rows is split into
consecutive chunks at sampled boundaries, and the window runs per chunk. Two steps make the result
match a window over the whole key: each chunk starts with copies of the last rows of the previous
chunk, and the totals of all rows before that overlap are added afterwards. Sampling affects only
load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formline.functions.columns import binary_search_last_true, alias_columns
from formline.operators.keyed import lookup, nulls_last_sort_keys
from formline.session import get_shuffle_partitions
from formline.sources.workspace import materialize

# Spark config key for the approximate minimum number of rows per chunk.
MIN_CHUNK_ROWS_SETTING = "spark.formline.minPieceRows"
_DEFAULT_MIN_CHUNK_ROWS = 25_000
_SAMPLES_PER_CHUNK = 256

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

WindowColumnBuilder = Callable[[WindowSpec], Mapping[str, Column]]


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    recent: WindowColumnBuilder | None = None,
    reach: int = 0,
) -> DataFrame:
    """Add window columns computed over the preceding rows of the same key.

    Args:
        df: The input rows. They are materialized because they are read several times.
        keys: Partition columns. If empty, the whole table is treated as one group.
        order_by: Sort columns, together unique within a key; ascending, nulls last.
        totals: Maps each new column to a sum or count over all preceding rows. A sum
            with no values is 0.
        recent: Takes the ordered window and returns new columns computed over it.
        reach: The maximum lookback of `recent`, in rows. `recent` must not look ahead.
    """
    if not keys:
        df = df.withColumn("_whole", F.lit(0))
        keys = ["_whole"]
    input_df, totals = materialize(df), totals or {}
    boundaries = _sample_chunk_boundaries(input_df, keys, order_by, reach)
    if not boundaries:
        return _scan_with_window(input_df, keys, order_by, totals, recent).drop(
            "_whole"
        )

    is_skewed = F.xxhash64(*keys).isin(
        sorted({boundary.hash for boundary in boundaries})
    )
    chunked = _assign_chunks(
        input_df, F.when(is_skewed, _place(keys, order_by)), boundaries
    )
    with_overlap = chunked.withColumn(
        "_piece", F.explode(F.sequence("_own_piece", "_last_piece"))
    )
    scanned = _scan_with_window(
        with_overlap.drop("_last_piece"), [*keys, "_piece"], order_by, totals, recent
    )
    scanned = scanned.filter(F.col("_piece") == F.col("_own_piece"))
    if totals:
        scanned = _add_prior_chunk_totals(
            scanned, chunked.filter(is_skewed), keys, totals
        )
    return scanned.drop("_whole", "_piece", "_own_piece")


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` is too small to be worth splitting. It should be cheap to count."""
    return df.count() <= _target_chunk_rows(df.sparkSession, 0)


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    recent: WindowColumnBuilder | None,
) -> DataFrame:
    """Compute the `scan_in_order` columns with a standard Spark window."""
    sort_columns = [F.asc_nulls_last(name) for name in order_by]
    window = Window.partitionBy(*keys).orderBy(*sort_columns)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    new_columns = {
        name: F.coalesce(total.over(preceding), zero) for name, total in totals.items()
    }
    new_columns |= recent(window) if recent else {}
    # Repartition and sort first to keep the windows' computed inputs out of the shuffle and sort.
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *sort_columns)
        .withColumns(new_columns)
    )


def _target_chunk_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the chunk size: a quarter of an average shuffle partition, or the minimum if larger."""
    min_rows = int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(_DEFAULT_MIN_CHUNK_ROWS)))
    return max(min_rows, math.ceil(total_rows / (4 * get_shuffle_partitions(spark))))


def _place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a row's global sort key as a single comparable struct."""
    fields = [*map(F.col, keys), *nulls_last_sort_keys(order_by)]
    return F.struct(
        *[field.alias(f"term_{index}") for index, field in enumerate(fields)]
    )


def _sample_chunk_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], reach: int
) -> list[Row]:
    """Return two boundaries per split: the start of the overlap and the start of the new chunk.

    A boundary holds its key's `hash` and its sort key as JSON in `place`. The two are `reach`
    sampled rows apart, so at least that many rows overlap. There are at most about four splits
    per shuffle partition, regardless of table size.
    """
    total_rows = df.count()
    chunk_rows = _target_chunk_rows(df.sparkSession, total_rows)
    if total_rows <= chunk_rows:
        return []
    stride = max(min(_SAMPLES_PER_CHUNK, chunk_rows), 2 * reach)
    sample = df.filter(F.pmod(F.xxhash64(*keys, *order_by), F.lit(chunk_rows)) < stride)
    window = Window.partitionBy(*keys).orderBy("_place")
    ranked = sample.withColumn("_place", _place(keys, order_by)).select(
        F.xxhash64(*keys).alias("hash"),
        F.array(F.lag("_place", reach).over(window), "_place").alias("places"),
        F.row_number().over(window).alias("rank"),
    )
    boundaries = ranked.filter(F.col("rank") % stride == 0).withColumn(
        "place", F.explode("places")
    )
    return boundaries.select(
        "hash", F.to_json("place", _LOSSLESS_JSON_OPTIONS).alias("place")
    ).collect()


def _assign_chunks(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Row]
) -> DataFrame:
    """Add each row's chunk (`_own_piece`) and the last chunk that needs it (`_last_piece`).

    Both are 0 where `sort_key` is null.
    """
    df = df.withColumn("_place", sort_key)
    boundary_index = F.col("_passed")
    boundaries_json = F.lit(f"[{','.join(boundary.place for boundary in boundaries)}]")
    array_type = ArrayType(df.schema["_place"].dataType)
    boundary_keys = F.sort_array(
        F.from_json(boundaries_json, array_type, _LOSSLESS_JSON_OPTIONS)
    )
    search = binary_search_last_true(
        len(boundaries),
        lambda index: F.try_element_at(boundary_keys, index) <= F.col("_place"),
    )
    df = df.withColumn("_passed", F.when(F.isnull("_place"), 0).otherwise(search))
    chunk_ids = {
        "_own_piece": F.shiftright(boundary_index, 1),
        "_last_piece": F.shiftright(boundary_index + 1, 1),
    }
    return df.withColumns(chunk_ids).drop("_place", "_passed")


def _add_prior_chunk_totals(
    scanned: DataFrame,
    skewed_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Offset each chunk's running totals by the totals of the earlier rows outside its window."""
    chunk_totals = skewed_df.groupBy(*keys, "_last_piece").agg(*alias_columns(totals))
    window = Window.partitionBy(*keys).orderBy("_last_piece")
    offsets = chunk_totals.select(
        *keys,
        (F.col("_last_piece") + 1).alias("_piece"),
        F.struct(*[F.sum(name).over(window).alias(name) for name in totals]).alias(
            "_unseen"
        ),
    )
    # There is one row per chunk, so the number of shuffle partitions bounds this broadcast.
    joined = lookup(scanned, F.broadcast(offsets), [*keys, "_piece"], nulls_equal=True)
    adjusted_totals = {
        name: F.col(name) + F.coalesce(F.col("_unseen")[name], F.lit(0))
        for name in totals
    }
    return joined.withColumns(adjusted_totals).drop("_unseen")
