"""Parse scraped match rows into numeric columns, kickoff timestamps and game keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.dates import parse_kickoff
from formline.functions.games import game_key, is_played, outcome_label
from formline.functions.numbers import to_integer
from formline.matches.teams import with_team_keys
from formline.operators.frames import coerce_numeric, require_columns, with_column_once
from formline.operators.keyed import dedup_keep_last
from formline.schemas import ENTRY_KEY, SCORE_COLUMNS, STAT_COLUMNS

TEAM_GAME_KEY = ("game_key", "team_key")
TEAM_SEASON_KEY = ("season", "team_key")
# Sort order of a team's rows across seasons, with null kickoffs last.
GAME_ORDER = ("kickoff_at", "row_id")
# Columns that identify a row's game and its position in the team's history.
ROW_KEY_COLUMNS = (*TEAM_GAME_KEY, "opponent_key", *GAME_ORDER)

_REQUIRED_COLUMNS = (*ENTRY_KEY, "date", "time", "result", "home_away", *STAT_COLUMNS)


def with_numeric_columns(matches: DataFrame) -> DataFrame:
    """Cast the statistics, week and season to numbers; add `target` (win label) and `played`."""
    typed_df = coerce_numeric(matches, STAT_COLUMNS, whole=["week", "season"])
    return typed_df.withColumns(
        {"target": outcome_label("result"), "played": is_played()}
    )


def with_kickoff(matches: DataFrame) -> DataFrame:
    """Add `kickoff_at`, parsed from the date, time and season strings; null for undated rows."""
    season_df = matches.withColumn("_season", to_integer("season"))
    return _with_kickoff_for_season(season_df, "_season").drop("_season")


def _with_kickoff_for_season(matches: DataFrame, season_col: str) -> DataFrame:
    return with_column_once(
        matches, "kickoff_at", parse_kickoff("date", "time", season_col)
    )


def with_calendar_features(
    df: DataFrame, timestamp_col: str = "kickoff_at"
) -> DataFrame:
    """Add `day_code` (Monday = 0, Sunday = 6) and `hour`."""
    return df.withColumns(
        {"day_code": F.weekday(timestamp_col), "hour": F.hour(timestamp_col)}
    )


def with_game_keys(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `team_key`, `opponent_key` and the `game_key` that both rows of a game share."""
    return with_team_keys(df, teams).withColumn(
        "game_key", game_key("team_key", "opponent_key", "kickoff_at")
    )


def parse_matches(matches: DataFrame) -> DataFrame:
    """Parse the numeric columns and kickoff times of scraped rows. Malformed values never raise."""
    require_columns(matches, _REQUIRED_COLUMNS, "the match table")
    return _with_kickoff_for_season(with_numeric_columns(matches), "season")


def clean_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Parse scraped rows and add team and game keys. The result is the input to most jobs."""
    return with_game_keys(parse_matches(matches), teams)


def deduplicate_team_games(
    clean_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per game and team: the latest kickoff, breaking ties by highest `row_id`.

    Duplicates come from schedules that are ingested twice and games that are corrected later. The
    result has the three keys, `kickoff_at`, `row_id`, any extra `columns` and a `copies` count.
    """
    keyed_df = clean_df.filter(F.isnotnull("game_key"))
    projected_df = keyed_df.select(*ROW_KEY_COLUMNS, *columns)
    return dedup_keep_last(
        projected_df, TEAM_GAME_KEY, GAME_ORDER, {"copies": F.count("*")}
    )


def played_games(clean_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated team games that have both scores, including the score columns."""
    return (
        deduplicate_team_games(clean_df, [*SCORE_COLUMNS, *columns])
        .filter(is_played())
        .drop("copies")
    )
