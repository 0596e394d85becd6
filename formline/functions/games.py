"""Column expressions for game keys and outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName, as_column
from formline.functions.dates import format_date_key, timestamp_ntz_literal


def game_key(
    team: ColumnOrName, opponent: ColumnOrName, kickoff: ColumnOrName
) -> Column:
    """Build the `min_team|max_team|date` key shared by both rows of a game; null if any part is null."""
    team = as_column(team)
    opponent = as_column(opponent)
    sep = F.lit("|")
    key = F.concat(
        F.least(team, opponent),
        sep,
        F.greatest(team, opponent),
        sep,
        format_date_key(kickoff),
    )
    return F.when(team.isNotNull() & opponent.isNotNull(), key)


def kicks_off_by(cutoff: datetime) -> Column:
    """Check whether the game starts at or before `cutoff`; null if `kickoff_at` is null."""
    return F.col("kickoff_at") <= timestamp_ntz_literal(cutoff)


def is_played() -> Column:
    """Check whether both scores are non-null."""
    return F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull()


def margin() -> Column:
    """Return the team score minus the opponent score."""
    return F.col("team_score") - F.col("opponent_score")


def predicted_margin() -> Column:
    """Return the predicted team score minus the predicted opponent score."""
    return F.col("pred_team_score") - F.col("pred_opponent_score")


def outcome_label(result: ColumnOrName) -> Column:
    """Return 1 if the result text is exactly W, otherwise 0."""
    return as_column(result).eqNullSafe("W").cast("int")


def win_flag(score: ColumnOrName, other: ColumnOrName) -> Column:
    """Return 1 if `score` is strictly greater than `other`, otherwise 0 (including ties and nulls)."""
    return F.when(as_column(score) > as_column(other), 1).otherwise(0)


def result_label(score: ColumnOrName, other: ColumnOrName) -> Column:
    """Return W if `score` is strictly greater than `other`, otherwise L (including ties and nulls)."""
    return F.when(as_column(score) > as_column(other), "W").otherwise("L")


def venue(home_away: ColumnOrName) -> Column:
    """Map the schedule's venue marker to home (null), away ("@"), neutral ("N") or other."""
    marker = as_column(home_away)
    return (
        F.when(marker.isNull(), "home")
        .when(marker == "@", "away")
        .when(marker == "N", "neutral")
        .otherwise("other")
    )


def canonicalize_sides(score: ColumnOrName, other: ColumnOrName) -> dict[str, Column]:
    """Map a team's game row to `team_a`, `team_b`, `score_a` and `score_b`, with team_a <= team_b."""
    score, other = as_column(score), as_column(other)
    team_is_first = F.col("team_key") <= F.col("opponent_key")
    return {
        "team_a": F.least("team_key", "opponent_key"),
        "team_b": F.greatest("team_key", "opponent_key"),
        "score_a": F.when(team_is_first, score).otherwise(other),
        "score_b": F.when(team_is_first, other).otherwise(score),
    }


def winner() -> Column:
    """Return the higher-scoring of `team_a` and `team_b`, or null for ties and missing scores."""
    score_a = F.col("score_a")
    score_b = F.col("score_b")
    return F.when(score_a > score_b, F.col("team_a")).when(
        score_b > score_a, F.col("team_b")
    )
