"""Forecast consistency checks between the two sides of a game and across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.forecasts.table import FIXTURE_KEYS, PREDICTED_SCORES, normalize_forecasts
from formline.functions.columns import alias_columns
from formline.functions.games import predicted_margin, canonicalize_sides, winner
from formline.matches.cleaning import TEAM_GAME_KEY, with_game_keys
from formline.operators.keyed import dedup_keep_last


def reconcile_game_forecasts(forecasts: DataFrame, teams: DataFrame) -> DataFrame:
    """Average the two independently predicted sides into one forecast per run and game.

    `conflict` is `both_win` or `both_lose` if the sides contradict each other, otherwise `none`.
    """
    valid_forecasts = with_game_keys(normalize_forecasts(forecasts), teams).dropna(
        subset=["game_key", *PREDICTED_SCORES]
    )
    canonical_columns = alias_columns(canonicalize_sides(*PREDICTED_SCORES))
    sides = valid_forecasts.select(
        "run_at", *TEAM_GAME_KEY, "forecast_id", "pred_win", *canonical_columns
    )
    side_count = F.count("*")
    predicted_wins = F.sum("pred_win")
    conflict = (
        F.when((side_count == 2) & (predicted_wins == 2), "both_win")
        .when((side_count == 2) & (predicted_wins == 0), "both_lose")
        .otherwise("none")
    )
    games = (
        dedup_keep_last(sides, ["run_at", *TEAM_GAME_KEY], ["forecast_id"])
        .groupBy("run_at", "game_key")
        .agg(
            side_count.alias("sides"),
            F.min("team_a").alias("team_a"),
            F.max("team_b").alias("team_b"),
            F.avg("score_a").alias("score_a"),
            F.avg("score_b").alias("score_b"),
            conflict.alias("conflict"),
        )
    )
    return games.select(
        *games.drop("conflict").columns, winner().alias("winner"), "conflict"
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Compute the change in each fixture's predicted margin since the previous run that forecast it.

    Rows are deduplicated first, so each window partition has at most one row per run.
    """
    valid_forecasts = normalize_forecasts(forecasts).dropna(subset=PREDICTED_SCORES)
    margins = valid_forecasts.select(
        "forecast_id", *FIXTURE_KEYS, "run_at", predicted_margin().alias("margin")
    )
    fixture_window = Window.partitionBy(*FIXTURE_KEYS).orderBy("run_at")
    current_margin = F.col("margin")
    prev_margin = F.lag("margin").over(fixture_window)
    revisions = dedup_keep_last(
        margins, [*FIXTURE_KEYS, "run_at"], ["forecast_id"]
    ).select(
        "forecast_id",
        *FIXTURE_KEYS,
        "run_at",
        F.lag("run_at").over(fixture_window).alias("prev_run_at"),
        current_margin.alias("pred_margin"),
        prev_margin.alias("prev_pred_margin"),
        (current_margin - prev_margin).alias("margin_change"),
        ((current_margin > 0) != (prev_margin > 0)).alias("flipped"),
    )
    return revisions.dropna(subset="prev_run_at")
