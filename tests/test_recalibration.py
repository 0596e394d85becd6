"""Tests for recalibrating forecasts against the results of earlier runs."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from formline.forecasts.queries import recalibrate_forecasts
from tests.support.compare import assert_same_rows
from tests.support.tables import make_match_record, write_data_dir

FIRST_RUN_AT = datetime(2025, 10, 1, 12)


def forecast(team, run_at, team_score, opponent_score=5.0):
    game = {
        "team": team,
        "opponent": "X",
        "season": 2025,
        "kickoff_at": datetime(2025, 10, 5, 13),
    }
    return game | {
        "run_at": run_at,
        "pred_team_score": team_score,
        "pred_opponent_score": opponent_score,
    }


@pytest.mark.parametrize("level", [0.0, 1e9])
def test_recalibration_requires_thirty_known_results(spark, tmp_path, level):
    kickoff_times = ["12:00AM ET"] * 29 + ["1:00PM ET"]
    games = [
        make_match_record(
            f"T{n}", "X", "October 5", 3 + 2 * n, n, time=kickoff_times[n]
        )
        for n in range(30)
    ]
    history = [forecast(f"T{n}", FIRST_RUN_AT, level + n) for n in range(30)]
    # The thirtieth result only counts from midnight in New York, which is 04:00 UTC.
    later_forecasts = [
        forecast("A", datetime(2025, 10, 6, 3), level + 10),
        forecast("A", datetime(2025, 10, 6, 4), level + 10, 9.0),
        forecast("B", datetime(2025, 10, 6, 4), math.inf, math.nan),
    ]
    data_dir = write_data_dir(
        tmp_path, match_rows=games, forecast_rows=history + later_forecasts
    )
    scores_df = recalibrate_forecasts(spark, data_dir).select(
        "forecast_id", "pred_team_score", "pred_opponent_score"
    )
    unchanged = [(n + 1, level + n, 5.0) for n in range(30)]
    assert_same_rows(
        scores_df,
        [*unchanged, (31, level + 10, 5.0), (32, 23.0, 9.0), (33, None, None)],
    )


def test_post_game_run_calibrates_later_runs_but_not_itself(spark, tmp_path):
    games = [
        make_match_record(f"T{n}", "X", "October 5", 3 + 2 * n, n) for n in range(30)
    ]
    post_game_run = [
        forecast(f"T{n}", datetime(2025, 10, 9, 12), float(n)) for n in range(30)
    ]
    next_run = forecast("A", datetime(2025, 10, 9, 13), 1.0)
    data_dir = write_data_dir(
        tmp_path, match_rows=games, forecast_rows=[*post_game_run, next_run]
    )
    scores_df = recalibrate_forecasts(spark, data_dir).select(
        "forecast_id", "pred_team_score"
    )
    assert_same_rows(scores_df, [*[(n + 1, float(n)) for n in range(30)], (31, 5.0)])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert recalibrate_forecasts(spark, write_data_dir(tmp_path)).isEmpty()
