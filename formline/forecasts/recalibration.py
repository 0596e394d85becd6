"""Recalibrate forecasts to correct the bias and overconfidence observed in earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.forecasts.grading import grade_forecasts
from formline.functions.dates import to_calendar_date, to_local_midnight
from formline.functions.numbers import finite_or_null
from formline.operators.frames import union_tables, unpivot_by_name
from formline.operators.keyed import lookup
from formline.schemas import PREDICTION_COLUMNS, STAT_COLUMNS, predicted
from formline.sources.workspace import materialize

# Fitting on fewer forecasts than this would add more noise than it removes.
MIN_HISTORY = 30

_BATCH_KEYS = ("statistic", "run_at", "cutoff")


def recalibrate_forecasts(
    forecasts: DataFrame, parsed_matches: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Replace each prediction with its fitted value on its run's line from `fit_calibration_lines`.

    Predictions without a calibration line are unchanged. NaN and infinite predictions become null.
    """
    line_entry = F.struct(
        "statistic", F.struct("mean_prediction", "mean_actual", "slope")
    )
    lines_by_run = fit_calibration_lines(
        forecasts, parsed_matches, min_history
    ).groupBy("run_at")
    lines = materialize(
        lines_by_run.agg(F.map_from_entries(F.collect_list(line_entry)).alias("_lines"))
    )

    def calibrate(statistic: str) -> Column:
        line = F.col("_lines")[statistic]
        prediction = finite_or_null(predicted(statistic))
        fitted_value = line["mean_actual"] + line["slope"] * (
            prediction - line["mean_prediction"]
        )
        return F.coalesce(fitted_value, prediction)

    calibrated_columns = {
        predicted(statistic): calibrate(statistic) for statistic in STAT_COLUMNS
    }
    return (
        lookup(forecasts, lines, ["run_at"])
        .withColumns(calibrated_columns)
        .drop("_lines")
    )


def fit_calibration_lines(
    forecasts: DataFrame, parsed_matches: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Fit a point-in-time least-squares line of actual on predicted values per run and statistic.

    Each run is fitted on earlier runs' forecasts for games up to its own cutoff. No line is returned
    if there are fewer than `min_history` of them or their predictions are constant. Forecasts are
    scanned once regardless of how many runs use them: the window has one row per run and game day.
    """
    runs = forecasts.select("run_at").distinct()
    fit_targets = runs.select(
        "run_at",
        to_local_midnight("run_at").alias("cutoff"),
        F.explode(F.lit(list(STAT_COLUMNS))).alias("statistic"),
    )
    # A run's target row has null `pairs`, so it sorts before that run's own forecasts.
    history_window = Window.partitionBy("statistic").orderBy(
        "cutoff", "run_at", F.isnotnull("pairs")
    )
    pair_count = F.col("pairs")

    def cumsum(value: Column) -> Column:
        return F.sum(value).over(history_window)

    # Centre the sums on the earliest means to avoid precision loss from a large common offset.
    origins = {
        f"origin_{axis}": F.first(f"mean_{axis}", True).over(history_window)
        for axis in "xy"
    }
    timeline = union_tables(
        [fit_targets, _compute_moments(forecasts, parsed_matches)]
    ).withColumns(origins)
    dx, dy = (F.col(f"mean_{axis}") - F.col(f"origin_{axis}") for axis in "xy")
    shift_x, shift_y = (
        cumsum(pair_count * offset) / cumsum(pair_count) for offset in (dx, dy)
    )
    sxx = (
        cumsum(F.col("sxx") + pair_count * dx * dx)
        - cumsum(pair_count) * shift_x * shift_x
    )
    sxy = (
        cumsum(F.col("sxy") + pair_count * dx * dy)
        - cumsum(pair_count) * shift_x * shift_y
    )
    has_variance = F.min("lowest").over(history_window) < F.max("highest").over(
        history_window
    )
    lines = timeline.select(
        "run_at",
        "statistic",
        cumsum(pair_count).alias("history"),
        (F.col("origin_x") + shift_x).alias("mean_prediction"),
        (F.col("origin_y") + shift_y).alias("mean_actual"),
        F.try_divide(sxy, sxx).alias("slope"),
        (pair_count.isNull() & has_variance).alias("is_line"),
    )
    return lines.filter(F.col("is_line") & (F.col("history") >= min_history)).drop(
        "is_line"
    )


def _compute_moments(forecasts: DataFrame, parsed_matches: DataFrame) -> DataFrame:
    """Compute moments of predicted (x) and actual (y) values per statistic, run and `cutoff`.

    `cutoff` is the earliest cutoff at which both values are available.
    """

    def build_xy_columns(statistic: str) -> dict[str, Column]:
        return {"x": F.col(predicted(statistic)), "y": F.col(statistic)}

    game_date = to_calendar_date("kickoff_at")
    is_past_midnight = F.col("kickoff_at") > game_date.cast("timestamp_ntz")
    known_at = F.date_add(game_date, is_past_midnight.cast("int")).cast("timestamp_ntz")
    results = parsed_matches.withColumn("known_at", known_at)
    graded = grade_forecasts(forecasts, results, [*STAT_COLUMNS, "known_at"]).dropna(
        subset="row_id"
    )
    cutoff = F.greatest("known_at", to_local_midnight("run_at")).alias("cutoff")
    graded = materialize(
        graded.select("run_at", cutoff, *STAT_COLUMNS, *PREDICTION_COLUMNS)
    )
    samples = unpivot_by_name(
        graded, ["run_at", "cutoff"], "statistic", STAT_COLUMNS, build_xy_columns
    )
    samples = samples.filter(F.isnotnull("x") & F.isnotnull("y"))
    means = samples.groupBy(*_BATCH_KEYS).agg(
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")
    )
    # A second, mean-centred pass is more precise than the online updates in `regr_sxy`.
    dx, dy = (F.col(axis) - F.col(f"mean_{axis}") for axis in "xy")
    return (
        lookup(samples, materialize(means), _BATCH_KEYS, "inner")
        .groupBy(*means.columns)
        .agg(
            F.count("*").alias("pairs"),
            F.sum(dx * dx).alias("sxx"),
            F.sum(dx * dy).alias("sxy"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
        )
    )
