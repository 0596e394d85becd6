"""Reference implementations of the Spark rating jobs, computed directly from the formulas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from statistics import fmean

import numpy as np

from tests.support.compare import sql_records


def elo_ratings(data_dir: str) -> Iterator[tuple]:
    games_by_week = defaultdict(list)
    for game in sql_records(data_dir, "played_games"):
        game_date = game["kickoff_at"].date()
        games_by_week[game_date - timedelta(days=(game_date.weekday() - 1) % 7)].append(
            game
        )
    ratings = defaultdict(lambda: 1500.0)
    for week_start, games in sorted(games_by_week.items()):
        residuals_by_team = defaultdict(list)
        for game in games:
            rating_diff = ratings[game["opponent_key"]] - ratings[game["team_key"]]
            outcome = 0.5 if game["margin"] == 0 else float(game["margin"] > 0)
            residuals_by_team[game["team_key"]].append(
                outcome - 1 / (1 + 10 ** (rating_diff / 400))
            )
        for team, residuals in residuals_by_team.items():
            previous_rating = ratings[team]
            ratings[team] += 20 * fmean(residuals)
            yield team, week_start, len(residuals), previous_rating, ratings[team]


def adjusted_ratings(data_dir: str) -> Iterator[tuple]:
    games_by_season = defaultdict(lambda: defaultdict(list))
    for game in sql_records(data_dir, "played_games"):
        games_by_season[game["season"]][game["team_key"]].append(game)
    for season, games_by_team in games_by_season.items():
        team_index = {team: i for i, team in enumerate(games_by_team)}
        matrix = np.diag([len(games) + 4.0 for games in games_by_team.values()])
        rhs = np.full(len(games_by_team), 400.0)
        for team, games in games_by_team.items():
            for game in games:
                rhs[team_index[team]] += game["margin"]
                if game["opponent_key"] in team_index:
                    matrix[team_index[team], team_index[game["opponent_key"]]] -= 1
                else:
                    rhs[team_index[team]] += 100
        ratings = np.linalg.solve(matrix, rhs).tolist()
        for (team, games), rating in zip(games_by_team.items(), ratings, strict=True):
            yield season, team, len(games), fmean(
                game["margin"] for game in games
            ), rating
