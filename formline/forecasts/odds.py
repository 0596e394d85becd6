"""Season outcome probabilities per team, assuming the latest forecasts are well calibrated.

Win total distributions are exact. First place also depends on other teams' games, so it is estimated
by Monte Carlo simulation. Each game's random draws are seeded by its key: both teams get the same
outcomes even in different tasks, so a league never has to be shuffled into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.forecasts.consistency import reconcile_game_forecasts
from formline.functions.dates import to_local_midnight
from formline.functions.games import margin
from formline.matches.cleaning import TEAM_SEASON_KEY, deduplicate_team_games
from formline.operators.keyed import lookup
from formline.schemas import SCORE_COLUMNS
from formline.settings import GUEST_TEAMS
from formline.sources.workspace import materialize

# Logistic scale: the predicted margin, in points, that adds 1 to the log-odds of winning.
POINTS_PER_LOG_ODDS = 12
# Keeps the standard error of the first-place probability at or below 0.005.
NUM_TRIALS = 10_000

_MAX_UNSLICED_TEAMS = 64
_SLICE_KEYS = ("group_key", "slice")
_LEADERS_SCHEMA = "group_key string, best array<int>, tied array<int>"

# Per trial, the maximum win total in a set of teams and the number of teams tied at that total.
Leaders = tuple[np.ndarray, np.ndarray]


def season_odds(
    forecasts: DataFrame,
    clean_matches: DataFrame,
    teams: DataFrame,
    groups: DataFrame,
    guest_teams: Sequence[str] = GUEST_TEAMS,
    num_trials: int = NUM_TRIALS,
    seed: int = 0,
) -> DataFrame:
    """Return one row of odds per team for the latest forecast season, as of its latest run.

    `wins` counts wins up to the run's cutoff. `win_chances` holds the probabilities of 0 to
    `games_left` additional wins. `first_place` is the probability of having the most wins in the
    team's group, with ties split evenly. `groups` is the output of `league_groups`.
    `guest_teams` are included only as opponents.
    """
    latest_run = forecasts.agg(F.max(F.struct("season", "run_at")).alias("run")).select(
        "run.*"
    )
    latest_run = materialize(latest_run)
    cutoff = latest_run.select("season", to_local_midnight("run_at").alias("cutoff"))
    is_member = ~F.col("team_key").isin(list(guest_teams))
    is_win_by_cutoff = (margin() > 0) & (F.col("kickoff_at") <= F.col("cutoff"))
    wins_to_date = (
        lookup(
            deduplicate_team_games(
                clean_matches.where(is_member), ["season", *SCORE_COLUMNS]
            ),
            cutoff,
            ["season"],
            "inner",
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count_if(is_win_by_cutoff).alias("wins"))
    )

    games = reconcile_game_forecasts(
        lookup(forecasts, latest_run, latest_run.columns, "semi"), teams
    )
    games_array = F.sort_array(F.collect_list(F.struct("seed", "low", "high"))).alias(
        "games"
    )
    remaining_games = (
        _build_win_intervals(games, seed)
        .where(is_member)
        .groupBy("team_key")
        .agg(games_array)
    )

    team_schedules = lookup(
        lookup(wins_to_date, remaining_games, ["team_key"]),
        groups,
        ["team_key"],
        "inner",
    )
    # Both slice size and slice count grow with the square root of the group size.
    num_slices = F.ceil(F.sqrt(F.col("group_size") / _MAX_UNSLICED_TEAMS))
    team_schedules = materialize(
        team_schedules.withColumns(
            {
                "games": F.coalesce("games", F.array()),
                "slice": F.pmod(F.xxhash64("team_key"), num_slices),
            }
        )
    )
    win_probs = F.transform("games", lambda game: game["high"] - game["low"])
    return team_schedules.join(
        _estimate_first_place_odds(team_schedules, num_trials), "team_key"
    ).select(
        *TEAM_SEASON_KEY,
        "group_key",
        "wins",
        F.size("games").cast("long").alias("games_left"),
        (F.col("wins") + F.aggregate(win_probs, F.lit(0.0), F.try_add)).alias(
            "expected_wins"
        ),
        _poisson_binomial_pmf(win_probs).alias("win_chances"),
        "first_place",
    )


def _build_win_intervals(games: DataFrame, seed: int) -> DataFrame:
    """Return, per game and team, the game's `seed` and the interval [`low`, `high`) of winning draws.

    A team listed as its own opponent gets a single row with a win probability of 1.
    """
    deficit = F.nanvl(F.col("score_b") - F.col("score_a"), F.lit(0.0))
    win_prob_a = 1 / (1 + F.exp(deficit / POINTS_PER_LOG_ODDS))
    team = F.col("team_key")
    sides = games.withColumn(
        "team_key", F.explode(F.array_distinct(F.array("team_a", "team_b")))
    )
    return sides.select(
        "team_key",
        F.shiftrightunsigned(F.xxhash64("game_key", F.lit(seed)), 1).alias("seed"),
        F.when(team == F.col("team_a"), 0.0).otherwise(win_prob_a).alias("low"),
        F.when(team == F.col("team_b"), 1.0).otherwise(win_prob_a).alias("high"),
    )


def _poisson_binomial_pmf(probs: Column) -> Column:
    """Return the probabilities that exactly 0, 1, ..., n of n independent events occur."""

    def add_event(pmf: Column, prob: Column) -> Column:
        return F.zip_with(
            F.array_append(pmf, 0.0),
            F.array_prepend(pmf, 0.0),
            lambda p_k, p_k_minus_1: p_k * (1 - prob) + p_k_minus_1 * prob,
        )

    return F.aggregate(probs, F.array(F.lit(1.0)), add_event)


def _estimate_first_place_odds(team_schedules: DataFrame, num_trials: int) -> DataFrame:
    """Estimate `first_place` by finding group leaders, then re-simulating each team to compare."""

    def find_slice_leaders(teams_pdf: pd.DataFrame) -> pd.DataFrame:
        tie_counts = np.ones(num_trials, np.int32)
        return _build_leaders_row(
            teams_pdf,
            (
                (totals, tie_counts)
                for totals in _simulate_win_totals(teams_pdf, num_trials)
            ),
        )

    def find_group_leaders(slices_pdf: pd.DataFrame) -> pd.DataFrame:
        return _build_leaders_row(
            slices_pdf, zip(slices_pdf["best"], slices_pdf["tied"], strict=True)
        )

    def compute_first_place(
        teams_pdf: pd.DataFrame, leaders_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        max_wins = leaders_pdf["best"].iloc[0]
        tie_counts = leaders_pdf["tied"].iloc[0]
        probs = [
            np.mean((totals == max_wins) / tie_counts)
            for totals in _simulate_win_totals(teams_pdf, num_trials)
        ]
        return teams_pdf[["team_key"]].assign(first_place=probs)

    teams_by_slice = team_schedules.select(
        *_SLICE_KEYS, "team_key", "wins", "games"
    ).groupBy(*_SLICE_KEYS)
    slice_leaders = teams_by_slice.applyInPandas(find_slice_leaders, _LEADERS_SCHEMA)
    group_leaders = slice_leaders.groupBy("group_key").applyInPandas(
        find_group_leaders, _LEADERS_SCHEMA
    )
    slices = team_schedules.select(*_SLICE_KEYS).distinct().toDF(*_SLICE_KEYS)
    leaders_by_slice = materialize(
        lookup(slices, group_leaders, ["group_key"], "inner")
    ).groupBy(*_SLICE_KEYS)
    return teams_by_slice.cogroup(leaders_by_slice).applyInPandas(
        compute_first_place, "team_key string, first_place double"
    )


def _simulate_win_totals(
    teams_pdf: pd.DataFrame, num_trials: int
) -> Iterator[np.ndarray]:
    """Yield one array per team with its simulated win total in each trial."""
    for wins, games in zip(teams_pdf["wins"], teams_pdf["games"], strict=True):
        totals = np.full(num_trials, wins, np.int32)
        for game in games:
            draws = np.random.default_rng(game["seed"]).random(num_trials)
            totals += (game["low"] <= draws) & (draws < game["high"])
        yield totals


def _build_leaders_row(
    group_pdf: pd.DataFrame, partial_leaders: Iterable[Leaders]
) -> pd.DataFrame:
    max_wins, tie_counts = reduce(_merge_leaders, partial_leaders)
    return pd.DataFrame(
        {
            "group_key": [group_pdf["group_key"].iloc[0]],
            "best": [max_wins],
            "tied": [tie_counts],
        }
    )


def _merge_leaders(ours: Leaders, theirs: Leaders) -> Leaders:
    max_wins = np.maximum(ours[0], theirs[0])
    return max_wins, sum(
        tie_counts * (totals == max_wins) for totals, tie_counts in (ours, theirs)
    )
