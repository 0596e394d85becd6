"""Feature diagnostics: fallback usage, predictive power and drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.features.encoding import league_means
from formline.features.form import (
    EXPANDING_WINDOW,
    FORM_WINDOW_GAMES,
    trailing_mean_name,
    with_trailing_means,
)
from formline.features.matrix import split_train_test, with_split
from formline.functions.games import is_played, kicks_off_by, margin, venue
from formline.functions.numbers import root_mean_square, fraction_where, is_non_constant
from formline.matches.cleaning import GAME_ORDER
from formline.operators.correlation import pairwise_correlations
from formline.operators.frames import (
    create_names_df,
    aggregate_by_name,
    unpivot_by_name,
)
from formline.schemas import PREDICTOR_COLUMNS, STAT_COLUMNS

CANDIDATE_WINDOWS = (1, 3, 5, 8, 16)


def form_fallbacks(clean_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Count the dated rows whose form comes from the trailing, expanding or league mean."""
    history_df = with_trailing_means(
        clean_df.select("team_key", *GAME_ORDER, "season", *STAT_COLUMNS), STAT_COLUMNS
    )
    period = F.when(kicks_off_by(cutoff), "past").otherwise("future")
    dated_df = history_df.dropna(subset="kickoff_at").withColumn("period", period)

    def build_aggregates(name: str) -> dict[str, Column]:
        trailing_mean = F.col(trailing_mean_name(name, FORM_WINDOW_GAMES))
        fallback_mean = F.when(
            trailing_mean.isNull(), F.col(trailing_mean_name(name, EXPANDING_WINDOW))
        )
        return {
            "recent_count": F.count(trailing_mean),
            "recent_mean": F.avg(trailing_mean),
            "history_count": F.count(fallback_mean),
            "history_mean": F.avg(fallback_mean),
            "league_count": F.count("*")
            - F.count(trailing_mean)
            - F.count(fallback_mean),
        }

    group_keys = ["season", "period"]
    summary_df = aggregate_by_name(
        dated_df, group_keys, "statistic", STAT_COLUMNS, build_aggregates
    )
    origins_df = unpivot_by_name(
        summary_df.join(league_means(history_df, cutoff), "statistic"),
        [*group_keys, "statistic"],
        "origin",
        ["recent", "history", "league"],
        lambda origin: {
            "row_count": F.col(f"{origin}_count"),
            "mean_form": F.col(f"{origin}_mean"),
        },
    )
    return origins_df.filter(F.col("row_count") > 0)


def form_window_accuracy(
    clean_df: DataFrame, window_sizes: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Compute the MAE and RMSE of each trailing mean and the expanding mean as naive forecasts."""
    history_df = with_trailing_means(
        clean_df.select("team_key", *GAME_ORDER, *STAT_COLUMNS),
        STAT_COLUMNS,
        window_sizes,
    )
    all_sizes = [*window_sizes, EXPANDING_WINDOW]

    def build_error_columns(name: str) -> dict[str, Column]:
        actual = F.col(name)
        return {
            f"error_{size}": actual - F.col(trailing_mean_name(name, size))
            for size in all_sizes
        }

    def build_aggregates(size: int) -> dict[str, Column]:
        error = F.col(f"error_{size}")
        return {
            "pairs": F.count(error),
            "mae": F.avg(F.abs(error)),
            "rmse": root_mean_square(error),
        }

    errors_df = unpivot_by_name(
        history_df.dropna(subset="kickoff_at"),
        [],
        "statistic",
        STAT_COLUMNS,
        build_error_columns,
    )
    stat_names_df = create_names_df(clean_df.sparkSession, STAT_COLUMNS, "statistic")
    padded_df = errors_df.unionByName(stat_names_df, allowMissingColumns=True)
    return aggregate_by_name(
        padded_df, ["statistic"], "window_rows", all_sizes, build_aggregates
    )


def rest_advantage(rest_df: DataFrame) -> DataFrame:
    """Compute win rate and mean margin of played rows, cubed by rest advantage and venue."""
    games_df = rest_df.filter(is_played()).select(
        (F.col("rest_days") - F.col("rest_days_opp")).alias("rest_gap"),
        venue("home_away").alias("venue"),
        margin().alias("margin"),
    )
    return (
        games_df.dropna(subset="rest_gap")
        .cube("rest_gap", "venue")
        .agg(
            F.count("*").alias("row_count"),
            fraction_where(F.col("margin") > 0).alias("win_rate"),
            F.avg("margin").alias("mean_margin"),
        )
    )


def feature_correlations(features_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the Pearson correlation of each predictor with each statistic on the training set.

    Nulls are dropped pairwise, so a null in one predictor does not affect the others. Constant
    columns have a null correlation.
    """
    train_df, _ = split_train_test(features_df, cutoff)
    correlations_df = pairwise_correlations(train_df, PREDICTOR_COLUMNS, STAT_COLUMNS)
    return correlations_df.toDF("predictor", "statistic", "pairs", "correlation")


def feature_drift(features_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each predictor's null rate, mean and standard deviation between train and test.

    `mean_shift` is the test mean minus the training mean, in training standard deviations.
    """
    values_df = with_split(features_df, cutoff).unpivot(
        "split", list(PREDICTOR_COLUMNS), "predictor", "value"
    )
    predictor_names_df = create_names_df(
        features_df.sparkSession, PREDICTOR_COLUMNS, "predictor"
    )
    profiles_df = (
        values_df.unionByName(predictor_names_df, allowMissingColumns=True)
        .groupBy("predictor")
        .pivot("split", ["train", "test"])
        .agg(
            fraction_where(F.isnull("value")).alias("missing"),
            F.avg("value").alias("mean"),
            F.when(~is_non_constant("value"), 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("sd"),
        )
    )
    mean_shift = F.try_divide(
        F.col("test_mean") - F.col("train_mean"), F.col("train_sd")
    )
    return profiles_df.withColumn("mean_shift", mean_shift)
