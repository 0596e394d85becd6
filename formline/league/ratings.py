"""Team ratings per season, adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.games import margin
from formline.matches.cleaning import TEAM_SEASON_KEY, played_games
from formline.operators.fixed_point import solve_fixed_point
from formline.operators.keyed import lookup
from formline.sources.workspace import materialize

NEUTRAL_RATING = 100.0
# Add this many ties against a neutral opponent to regularize the ratings of teams with few games.
PRIOR_TIE_GAMES = 4


def adjusted_ratings(matches: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compute each team's season rating in points, as the mean of margin plus opponent rating.

    Ratings within a season are interdependent, and are solved as a fixed point to within
    `tolerance` points. An opponent with no rows of its own gets the neutral rating.
    """
    pair_totals = materialize(
        played_games(matches, ["season"])
        .groupBy(*TEAM_SEASON_KEY, "opponent_key")
        .agg(F.count("*").alias("meetings"), F.sum(margin()).alias("margins"))
    )
    team_seasons = (
        pair_totals.groupBy(*TEAM_SEASON_KEY)
        .agg(F.sum("meetings").alias("games"), F.sum("margins").alias("margins"))
        .withColumn("node", F.concat_ws(" ", *TEAM_SEASON_KEY))
    )
    divisor = F.col("games") + PRIOR_TIE_GAMES
    weights = lookup(pair_totals.drop("margins"), team_seasons, TEAM_SEASON_KEY).select(
        "node",
        F.concat_ws(" ", "season", "opponent_key").alias("source"),
        (F.col("meetings") / divisor).alias("weight"),
    )
    equations = team_seasons.select(
        "node", (F.col("margins") / divisor).alias("constant")
    )
    return team_seasons.join(
        solve_fixed_point(equations, weights, tolerance), "node"
    ).select(
        *TEAM_SEASON_KEY,
        "games",
        (F.col("margins") / F.col("games")).alias("mean_margin"),
        (NEUTRAL_RATING + F.col("value")).alias("rating"),
    )
