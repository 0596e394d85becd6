"""Checks that every game has exactly one row per side, and that the two rows agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.columns import any_of, labels_where
from formline.functions.games import venue
from formline.matches.cleaning import TEAM_GAME_KEY, deduplicate_team_games
from formline.schemas import (
    DEFENSE_COLUMNS,
    OFFENSE_COLUMNS,
    SCORE_COLUMNS,
    STAT_COLUMNS,
)

_VALID_VENUE_PAIRS = ("home away", "away home", "neutral neutral")


def find_duplicate_game_keys(clean_df: DataFrame) -> DataFrame:
    """Return duplicate (game, team) keys, whether their rows conflict, and how many rows join to them.

    Every row is counted once as a copy under its own key and once as a lookup under its
    opponent's key, so that a single aggregation produces both counts.
    """
    values = F.struct("kickoff_at", *STAT_COLUMNS)
    exploded_df = clean_df.dropna(subset="game_key").select(
        "game_key",
        "row_id",
        values.alias("values"),
        F.posexplode(F.array("team_key", "opponent_key")).alias("role", "team_key"),
    )
    is_own_key = F.col("role") == 0
    row_id = F.when(is_own_key, F.col("row_id"))
    values = F.when(is_own_key, F.col("values"))
    key_counts = exploded_df.groupBy(*TEAM_GAME_KEY).agg(
        F.count_if(is_own_key).alias("copies"),
        F.min(row_id).alias("first_row_id"),
        F.max(row_id).alias("last_row_id"),
        (F.min(values) != F.max(values)).alias("conflicting"),
        F.count_if(~is_own_key).alias("lookups"),
    )
    return key_counts.filter(F.col("copies") > 1)


def with_mirror(deduplicated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `mirror` struct with `columns` from the opponent's row of the same game, if any.

    After deduplication a game has one row per side, so the mirror is the adjacent row in the window.
    """
    side_struct = F.struct(*columns)
    game_window = Window.partitionBy("game_key").orderBy("team_key")
    return deduplicated_df.withColumn(
        "mirror",
        F.coalesce(
            F.lead(side_struct).over(game_window), F.lag(side_struct).over(game_window)
        ),
    )


def find_mirror_mismatches(clean_df: DataFrame) -> DataFrame:
    """Return one row per deduplicated row and problem: a missing or conflicting mirror row.

    Statistics are compared only where both rows have them.
    """
    deduplicated_df = deduplicate_team_games(
        clean_df, ["home_away", *SCORE_COLUMNS, *OFFENSE_COLUMNS, *DEFENSE_COLUMNS]
    )
    paired_df = with_mirror(
        deduplicated_df,
        ["row_id", "kickoff_at", "home_away", "opponent_score", *DEFENSE_COLUMNS],
    )
    mirror = F.col("mirror")
    venue_pair = F.concat_ws(" ", venue("home_away"), venue(mirror["home_away"]))
    column_pairs = zip(OFFENSE_COLUMNS, DEFENSE_COLUMNS, strict=True)
    checks = {
        "no_mirror": mirror.isNull(),
        "kickoff": F.col("kickoff_at") != mirror["kickoff_at"],
        "venue": mirror.isNotNull() & ~venue_pair.isin(*_VALID_VENUE_PAIRS),
        "score": F.col("team_score") != mirror["opponent_score"],
        "box_score": any_of(
            F.col(offense) != mirror[defense] for offense, defense in column_pairs
        ),
    }
    return paired_df.select(
        "row_id",
        F.explode(labels_where(checks)).alias("problem"),
        *TEAM_GAME_KEY,
        mirror["row_id"].alias("mirror_row_id"),
    )
