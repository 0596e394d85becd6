"""Game records and season standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import alias_columns
from formline.functions.games import (
    is_played,
    margin,
    canonicalize_sides,
    venue,
    winner,
)
from formline.matches.cleaning import (
    GAME_ORDER,
    TEAM_SEASON_KEY,
    deduplicate_team_games,
    played_games,
)
from formline.operators.keyed import lookup
from formline.operators.sequences import scan_in_order
from formline.schemas import SCORE_COLUMNS
from formline.sources.workspace import materialize


def game_results(matches: DataFrame) -> DataFrame:
    """Return one record per game, preferring a played row and then the lowest `team_key`."""
    venue_type = venue("home_away")
    home_team = F.when(venue_type == "home", F.col("team_key")).when(
        venue_type == "away", F.col("opponent_key")
    )
    record = F.struct(
        "season",
        "week",
        "kickoff_at",
        *alias_columns(canonicalize_sides(*SCORE_COLUMNS)),
        home_team.alias("home_team"),
    )
    games = (
        deduplicate_team_games(matches, ["season", "week", "home_away", *SCORE_COLUMNS])
        .groupBy("game_key")
        .agg(
            F.count("*").alias("sides"),
            F.min_by(record, F.struct(~is_played(), "team_key")).alias("record"),
        )
    )
    return games.select("game_key", "sides", "record.*").withColumn("winner", winner())


def season_standings(matches: DataFrame) -> DataFrame:
    """Compute each team's season record, points, longest win streak and opponent win share.

    Streaks are found with gaps-and-islands grouping: consecutive wins share the same running
    count of non-wins.
    """
    is_win = margin() > 0
    games = scan_in_order(
        played_games(matches, ["season"]).drop("game_key"),
        TEAM_SEASON_KEY,
        GAME_ORDER,
        totals={"streak": F.count_if(~is_win)},
    )

    agg_exprs = {
        "wins": F.count_if(is_win),
        "losses": F.count_if(margin() < 0),
        "ties": F.count_if(margin() == 0),
        "points_for": F.sum("team_score"),
        "points_against": F.sum("opponent_score"),
    }
    wins = F.sum("wins")
    losses = F.sum("losses")
    ties = F.sum("ties")
    standings = materialize(
        games.groupBy(*TEAM_SEASON_KEY, "streak")
        .agg(*alias_columns(agg_exprs))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in agg_exprs],
            ((wins + ties / 2) / (wins + losses + ties)).alias("win_share"),
            F.max("wins").alias("longest_streak"),
        )
    )

    win_shares = standings.select(
        "season", F.col("team_key").alias("opponent_key"), "win_share"
    )
    schedule_strength = (
        lookup(
            games.select(*TEAM_SEASON_KEY, "opponent_key"),
            win_shares,
            ["season", "opponent_key"],
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.avg("win_share").alias("opponent_win_share"))
    )
    return standings.join(schedule_strength, list(TEAM_SEASON_KEY))
