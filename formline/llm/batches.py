"""Helpers for running vectorized functions over text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from formline.functions.columns import ColumnOrName, as_column

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20
# Spark defaults to 64 MB batches, and both the JVM and the Python worker hold several copies.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def _slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return consecutive row ranges that each exceed `slice_bytes` by less than one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    split_indices = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // slice_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already configured. Results are unaffected."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def apply_text_udf(
    func: Callable[..., Any],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName,
) -> Column:
    """Apply `func` as an Arrow UDF that produces one value per text.

    Args:
        func: Takes a list of UTF-8 texts and an Arrow array for each of `extra_cols`, and returns
            a sequence with one value per text.
        return_type: The Spark type of the returned values, as a DDL string.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(
                func(
                    to_utf8_bytes(texts[rows]), *[array[rows] for array in extra_arrays]
                ),
                arrow_type,
            )
            for rows in _slices(texts, SLICE_BYTES)
        ]
        return pa.concat_arrays(results)

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(as_column(text).cast("string"), *extra_cols)


def map_text_batches(
    df: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`, producing any number of output rows per slice.

    Args:
        df: A DataFrame with a `text` column.
        func: Takes a slice's UTF-8 texts and the slice itself, and returns columns by name.
        schema: The output schema, as a DDL string.
        slice_bytes: The approximate number of text bytes per slice.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch["text"], slice_bytes):
                yield pa.record_batch(
                    func(to_utf8_bytes(batch["text"][rows]), batch[rows]), arrow_schema
                )

    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", F.col("text").cast("string")).mapInArrow(apply, schema)
