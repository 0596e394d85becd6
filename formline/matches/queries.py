"""Named queries that show the match table at each stage of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.matches.cleaning import (
    with_calendar_features,
    deduplicate_team_games,
    with_kickoff,
    with_numeric_columns,
)
from formline.matches.inputs import read_clean_matches, read_raw_matches
from formline.operators.ranking import preview
from formline.schemas import STAT_COLUMNS
from formline.sources.tables import read_table
from formline.sources.workspace import new_scratch_path


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five match rows in file order, as a sanity check after a load."""
    return preview(read_table(spark, data_dir, "match_rows"), ["row_id"])


def typed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's season, week and statistics as numbers, with its win label."""
    typed_df = with_numeric_columns(read_raw_matches(spark, data_dir))
    return typed_df.select(
        "row_id", "team", "season", "week", "target", "played", *STAT_COLUMNS
    )


def kickoff_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's kickoff, weekday and hour, from its yearless date and 12-hour time."""
    kickoff_df = with_calendar_features(with_kickoff(read_raw_matches(spark, data_dir)))
    return kickoff_df.select("row_id", "kickoff_at", "day_code", "hour")


def game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's team and opponent codes and the game key shared with the opponent's row."""
    return read_clean_matches(spark, data_dir).select(
        "row_id", "team_key", "opponent_key", "game_key"
    )


def dedup_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game, with the row count before deduplication."""
    detail_columns = ["season", "week", "home_away", *STAT_COLUMNS]
    return deduplicate_team_games(
        read_clean_matches(spark, data_dir), detail_columns
    ).select(
        "game_key",
        "team_key",
        "row_id",
        "copies",
        "opponent_key",
        "kickoff_at",
        *detail_columns,
    )
