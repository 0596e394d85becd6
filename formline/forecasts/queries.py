"""Named queries over published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.features.queries import features_as_of
from formline.forecasts import (
    baselines,
    consistency,
    odds,
    projection,
    recalibration,
    serving,
    table,
)
from formline.league.groups import league_groups
from formline.matches.cleaning import ROW_KEY_COLUMNS
from formline.matches.inputs import read_clean_matches, read_parsed_matches, read_teams
from formline.schemas import SCORE_COLUMNS
from formline.settings import CUTOFF
from formline.sources.tables import read_table, write_dataset
from formline.sources.workspace import materialize, new_scratch_path


def export_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's forecasts to CSV and return the labelled, numbered rows."""
    return table.export_forecasts(
        _read_forecasts(spark, data_dir), new_scratch_path(spark, "export")
    ).rows


def publish_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all runs and return the serving table with the latest forecast per team and game."""
    output_dir = new_scratch_path(spark, "serving")
    return serving.publish_latest_forecasts(
        _read_forecasts(spark, data_dir), output_dir
    )


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate forecasts using earlier runs' errors, then write and return them."""
    forecasts = _read_forecasts(spark, data_dir)
    parsed_matches = read_parsed_matches(spark, data_dir)
    recalibrated = recalibration.recalibrate_forecasts(forecasts, parsed_matches)
    return write_dataset(
        recalibrated, new_scratch_path(spark, "recalibrated"), "forecast_rows.parquet"
    )


def reconcile_game_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one forecast per run and game, flagging conflicts between its two sides."""
    teams = read_teams(spark, data_dir)
    return consistency.reconcile_game_forecasts(_read_forecasts(spark, data_dir), teams)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's forecast changes between runs, flagging changes of predicted winner."""
    return consistency.forecast_revisions(_read_forecasts(spark, data_dir))


def projected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by wins to date plus the wins predicted by the latest run."""
    return projection.projected_standings(
        _read_forecasts(spark, data_dir),
        read_clean_matches(spark, data_dir),
        read_teams(spark, data_dir),
    )


def season_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win total distribution and probability of finishing first in its league."""
    clean_matches = materialize(
        read_clean_matches(spark, data_dir).select(
            *ROW_KEY_COLUMNS, "season", *SCORE_COLUMNS
        )
    )
    forecasts = _read_forecasts(spark, data_dir)
    teams = read_teams(spark, data_dir)
    return odds.season_odds(
        forecasts, clean_matches, teams, league_groups(clean_matches, CUTOFF)
    )


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_rows")
