"""The published forecast table and its CSV files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.dates import format_weekday, to_calendar_date
from formline.functions.games import result_label, win_flag
from formline.operators.frames import nullify_non_finite
from formline.operators.ranking import with_row_number, sort_nulls_last
from formline.schemas import FORECAST_COLUMNS, FORECAST_FILE_SCHEMA, PREDICTION_COLUMNS
from formline.session import run_concurrently
from formline.sources.csv_files import number_in_file_order, read_csv, write_csv

log = logging.getLogger(__name__)

FORECASTS_DATASET = "forecasts"
OUTPUT_SORT_COLUMNS = ("season", "week", "kickoff_at", "team")
PREDICTED_SCORES = ("pred_team_score", "pred_opponent_score")
# Identifies one team's side of a game, using the team names as they appear in forecasts.
FIXTURE_KEYS = ("team", "opponent", "game_date")


@dataclass(frozen=True)
class ExportResult:
    """Output path, exported rows and per-run row counts from `export_forecasts`."""

    path: str
    rows: DataFrame
    rows_per_run: DataFrame


def normalize_forecasts(forecasts: DataFrame) -> DataFrame:
    """Replace NaN and infinite predictions with null and add derived columns.

    Adds `game_date`, the weekday `day`, and the predicted outcome as `pred_win` (1 or 0) and
    `pred_result` (W or L). Ties and missing scores do not count as wins.
    """
    prediction_columns = [
        name for name in forecasts.columns if name in PREDICTION_COLUMNS
    ]
    return nullify_non_finite(forecasts, prediction_columns).withColumns(
        {
            "game_date": to_calendar_date("kickoff_at"),
            "day": format_weekday("kickoff_at"),
            "pred_win": win_flag(*PREDICTED_SCORES),
            "pred_result": result_label(*PREDICTED_SCORES),
        }
    )


def select_forecast_columns(forecasts: DataFrame, *leading_columns: str) -> DataFrame:
    """Normalize forecasts and select `leading_columns` followed by the 23 published columns."""
    return normalize_forecasts(forecasts).select(*leading_columns, *FORECAST_COLUMNS)


def write_forecast_csv(forecasts: DataFrame, output_dir: str) -> str:
    """Write one run to `<output_dir>/forecasts`, sorted across part files, and return that path."""
    sorted_forecasts = sort_nulls_last(forecasts, [*OUTPUT_SORT_COLUMNS, "row_id"])
    return write_csv(
        sorted_forecasts.select(*FORECAST_COLUMNS), output_dir, FORECASTS_DATASET
    )


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one run's CSV files, assigning `forecast_id` in line order and a null `run_at`."""
    numbered = number_in_file_order(
        read_csv(spark, path, FORECAST_FILE_SCHEMA), "forecast_id"
    )
    return numbered.withColumn("run_at", F.lit(None).cast("timestamp_ntz"))


def export_forecasts(forecasts: DataFrame, output_dir: str) -> ExportResult:
    """Write each run to `<output_dir>/runs/run=<time>` in the published sort order.

    Only partitions for runs in `forecasts` are overwritten. `position` is the row number within a run.
    """
    labelled = select_forecast_columns(forecasts, "forecast_id", "run_at")
    sort_columns = [*OUTPUT_SORT_COLUMNS, "forecast_id"]
    run_partition = F.translate(F.col("run_at").cast("string"), " -:", "T")
    sorted_forecasts = sort_nulls_last(
        labelled.withColumn("run", run_partition), ["run", *sort_columns]
    )
    path, numbered = run_concurrently(
        forecasts.sparkSession,
        [
            lambda: write_csv(
                sorted_forecasts.select("run", *FORECAST_COLUMNS),
                output_dir,
                "runs",
                "run",
            ),
            lambda: with_row_number(labelled, ["run_at"], sort_columns),
        ],
    )
    rows = numbered.select("forecast_id", "run_at", "position", *FORECAST_COLUMNS)
    rows_per_run = forecasts.groupBy("run_at").agg(F.count("*").alias("exported_rows"))
    for run_at, row_count in rows_per_run.toLocalIterator():
        log.info("exported %d rows of the run at %s", row_count, run_at)
    return ExportResult(path, rows, rows_per_run)
