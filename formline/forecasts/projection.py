"""Projected final standings based on the latest forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.forecasts.table import FIXTURE_KEYS, normalize_forecasts
from formline.functions.dates import to_local_midnight
from formline.functions.games import margin
from formline.matches.cleaning import TEAM_SEASON_KEY, played_games
from formline.matches.teams import with_canonical_key, with_display_name
from formline.operators.keyed import dedup_keep_last, lookup
from formline.operators.ranking import rank_by_metric


def projected_standings(
    forecasts: DataFrame, clean_matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Rank teams by wins up to the cutoff of the season's latest run plus that run's predicted wins."""
    latest_runs = forecasts.groupBy("season").agg(F.max("run_at").alias("run_at"))

    latest_forecasts = lookup(
        normalize_forecasts(forecasts), latest_runs, ["season", "run_at"], "semi"
    )
    predictions = latest_forecasts.select(
        "season", *FIXTURE_KEYS, "forecast_id", "pred_win"
    )
    fixtures = dedup_keep_last(predictions, ["season", *FIXTURE_KEYS], ["forecast_id"])
    remaining_totals = (
        with_canonical_key(fixtures, "team", teams, "team_key")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("games_left"), F.sum("pred_win").alias("pred_wins"))
    )

    cutoffs = latest_runs.select("season", to_local_midnight("run_at").alias("cutoff"))
    played_totals = (
        lookup(played_games(clean_matches, ["season"]), cutoffs, ["season"], "inner")
        .filter(F.col("kickoff_at") <= F.col("cutoff"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("games_played"), F.count_if(margin() > 0).alias("wins"))
    )

    totals = lookup(remaining_totals, played_totals, TEAM_SEASON_KEY).fillna(
        0, ["games_played", "wins"]
    )
    standings = with_display_name(totals, "team_key", teams, "team_name").select(
        *TEAM_SEASON_KEY,
        "team_name",
        "games_played",
        "wins",
        "games_left",
        "pred_wins",
        (F.col("wins") + F.col("pred_wins")).alias("projected_wins"),
    )
    return rank_by_metric(standings, "projected_wins", "team_key", ["season"])
