"""Single-pass Pearson correlations between two sets of columns.

MLlib's correlation matrix does not support missing values, and one SQL aggregate per pair costs
hundreds of updates per row. Instead, each partition is reduced to a few moments per pair with
vectorized arithmetic, and Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.numbers import clip, finite_or_null, is_non_constant
from formline.operators.frames import create_names_df, union_tables

# `x` and `y` are means. `xx`, `yy` and `xy` are sums of products of deviations from the means.
_MOMENTS_SCHEMA = (
    "x_name string, y_name string, pairs bigint, "
    "x double, y double, xx double, yy double, xy double"
)


def pairwise_correlations(
    df: DataFrame, x_cols: Sequence[str], y_cols: Sequence[str]
) -> DataFrame:
    """Return the observation count (`pairs`) and `correlation` for each `x_name` and `y_name`.

    A null in one of `x_cols` excludes the row for that column only; `y_cols` must not contain
    nulls. The correlation is null if either column is constant.
    """
    all_pairs_df = create_names_df(df.sparkSession, x_cols, "x_name").select(
        "x_name",
        F.explode(F.lit(list(y_cols))).alias("y_name"),
        F.lit(0).alias("pairs"),
    )
    # Each window partition holds just one row per task.
    pair_count = F.col("pairs")
    pair_window = Window.partitionBy("x_name", "y_name")

    def deviation_from_global_mean(mean_col: str) -> Column:
        total = F.sum(pair_count * F.col(mean_col)).over(pair_window)
        return F.col(mean_col) - F.try_divide(
            total, F.sum(pair_count).over(pair_window)
        )

    def comoment(left: str, right: str) -> Column:
        return F.sum(
            F.col(left + right)
            + pair_count * F.col(f"{left}_gap") * F.col(f"{right}_gap")
        )

    denominator = F.sqrt(comoment("x", "x")) * F.sqrt(comoment("y", "y"))
    pearson = clip(
        finite_or_null(F.try_divide(comoment("x", "y"), denominator)), -1.0, 1.0
    )
    both_vary = (is_non_constant("x") | (F.max("xx") > 0)) & (
        is_non_constant("y") | (F.max("yy") > 0)
    )
    return (
        union_tables(
            [_compute_partition_moments(df, list(x_cols), list(y_cols)), all_pairs_df]
        )
        .withColumns(
            {
                "x_gap": deviation_from_global_mean("x"),
                "y_gap": deviation_from_global_mean("y"),
            }
        )
        .groupBy("x_name", "y_name")
        .agg(
            F.sum(pair_count).alias("pairs"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )


def _compute_partition_moments(
    df: DataFrame, x_cols: list[str], y_cols: list[str]
) -> DataFrame:
    """Compute per-partition moments for each column pair.

    Values are shifted by the partition's first valid row so large offsets do not lose precision.
    """

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        origins = {}
        counts = dict.fromkeys(x_cols, 0)
        sums = dict.fromkeys(x_cols, 0.0)
        for batch in batches:
            for name in x_cols:
                values = batch[[name, *y_cols]].to_numpy(float)[batch[name].notna()]
                if len(values):
                    deltas = values - origins.setdefault(name, values[0])
                    counts[name] += len(deltas)
                    sums[name] += np.sum(
                        [deltas, deltas * deltas, deltas * deltas[:, :1]], axis=1
                    )
        for name, origin in origins.items():
            total, sum_squares, sum_products = sums[name]
            mean_delta = total / counts[name]
            means = origin + mean_delta
            sum_squares = sum_squares - total * mean_delta
            yield pd.DataFrame(
                {
                    "x_name": name,
                    "y_name": y_cols,
                    "pairs": counts[name],
                    "x": means[0],
                    "y": means[1:],
                    "xx": sum_squares[0],
                    "yy": sum_squares[1:],
                    "xy": (sum_products - total * mean_delta[0])[1:],
                }
            )

    return df.select(*dict.fromkeys(x_cols + y_cols)).mapInPandas(
        summarize_partition, _MOMENTS_SCHEMA
    )
