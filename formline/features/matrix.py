"""Train/test split of the feature rows and export of the training matrix."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.games import kicks_off_by
from formline.functions.numbers import to_double_array
from formline.operators.frames import (
    drop_unlabelled,
    all_not_null,
    create_names_df,
    split_by_time,
)
from formline.schemas import PREDICTOR_COLUMNS, STAT_COLUMNS
from formline.sources.tables import write_dataset


def split_train_test(
    features_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into train (rows up to the cutoff with no null statistics) and test (later rows)."""
    past_df, future_df = split_by_time(features_df, "kickoff_at", cutoff)
    return drop_unlabelled(past_df, STAT_COLUMNS), future_df


def with_split(features_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows of `split_train_test` as one DataFrame with a `split` column."""
    is_past = kicks_off_by(cutoff)
    split = F.when(is_past & all_not_null(STAT_COLUMNS), "train").when(~is_past, "test")
    return features_df.withColumn("split", split).dropna(subset="split")


def training_matrix(features_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return training and test rows with predictors and targets as arrays in model order."""
    array_columns = [
        to_double_array(PREDICTOR_COLUMNS).alias("predictors"),
        to_double_array(STAT_COLUMNS).alias("targets"),
    ]
    return with_split(features_df, cutoff).select("row_id", "split", *array_columns)


def write_training_matrix(
    features_df: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Write `training_matrix` for use by external models, and read it back.

    Rows are partitioned into `matrix/split=train` and `matrix/split=test`. The `predictors` and
    `targets` datasets map each zero-based array `position` to its column name.
    """
    for dataset, names in {
        "predictors": PREDICTOR_COLUMNS,
        "targets": STAT_COLUMNS,
    }.items():
        write_dataset(
            create_names_df(features_df.sparkSession, names), output_dir, dataset
        )
    return write_dataset(
        training_matrix(features_df, cutoff),
        output_dir,
        "matrix",
        partition_by=["split"],
    )
