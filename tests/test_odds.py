"""Check season odds against exhaustive enumeration of a small season's outcomes."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from itertools import product

import pytest

from formline.forecasts.queries import season_odds
from tests.support.compare import sql_records
from tests.support.tables import make_match_record, write_data_dir

RUN_AT = datetime(2025, 11, 1, 12)


def forecast(team, opponent, day, margin, run_at=RUN_AT):
    game = {
        "team": team,
        "opponent": opponent,
        "kickoff_at": datetime(2025, 11, day, 13),
    }
    scores = {"pred_team_score": 20.0 + margin, "pred_opponent_score": 20.0}
    return game | scores | {"season": 2025, "run_at": run_at}


def enumerate_outcomes(games):
    """Yield the probability and additional wins per team for every combination of winners."""
    outcomes = []
    for team, opponent, _, margin in games:
        win_prob = 1 / (1 + math.exp(-margin / 12))
        outcomes.append([(win_prob, team), (1 - win_prob, opponent)])
    for scenario in product(*outcomes):
        probs, winners = zip(*scenario, strict=True)
        yield math.prod(probs), Counter(winners)


@pytest.mark.parametrize("also_rans", [0, 300])
def test_odds_match_exhaustive_enumeration(spark, tmp_path, also_rans):
    records = [
        make_match_record("A", "B", "October 5", 21, 7),
        make_match_record("A", "B", "October 5", 24, 7),
        make_match_record("B", "C", "October 12", 7, 7),
        make_match_record("C", "D", "October 19", 9, 3),
        make_match_record("D", "A", "November 1", 30, 0),
        make_match_record("GUEST", "A", "October 26", 3, 0),
        make_match_record("LONE", "GUEST", "October 26", 0, 3),
        *[
            make_match_record(f"T{n}", "A", "October 26", 0, 3)
            for n in range(also_rans)
        ],
    ]
    games = [
        ("A", "B", 2, -6),
        ("B", "C", 3, 10),
        ("D", "A", 4, 3),
        ("C", "D", 5, 0),
        ("B", "GUEST", 6, 14),
        ("A", "C", 7, 1),
        ("D", "D", 8, 5),
    ]
    forecasts = [forecast(*game) for game in games]
    forecasts.append(forecast("A", "D", 9, 30, run_at=datetime(2025, 10, 25)))
    data_dir = write_data_dir(tmp_path, match_rows=records, forecast_rows=forecasts)
    odds = {row.team_key: row for row in season_odds(spark, data_dir).collect()}

    current_wins = Counter("AC")
    first_place_probs = Counter()
    future_win_probs = Counter()
    for prob, future_wins in enumerate_outcomes(games):
        totals = {team: current_wins[team] + future_wins[team] for team in "ABCD"}
        leaders = [team for team in totals if totals[team] == max(totals.values())]
        first_place_probs.update(dict.fromkeys(leaders, prob / len(leaders)))
        future_win_probs.update({(team, future_wins[team]): prob for team in totals})

    assert len(odds) == 5 + also_rans
    assert tuple(odds["LONE"]) == (2025, "LONE", "LONE", 0, 0, 0.0, [1.0], 1.0)
    for team in "ABCD":
        row, probs = odds[team], [future_win_probs[team, count] for count in range(4)]
        expected_future_wins = sum(count * prob for count, prob in enumerate(probs))
        assert (row.group_key, row.wins, row.games_left) == ("A", current_wins[team], 3)
        assert row.win_chances == pytest.approx(probs)
        assert row.expected_wins == pytest.approx(
            current_wins[team] + expected_future_wins
        )
        assert row.first_place == pytest.approx(first_place_probs[team], abs=0.02)
    assert sum(row.first_place for row in odds.values()) == pytest.approx(2)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_probabilities_sum_to_one_in_every_league(request, spark, data):
    data_dir = request.getfixturevalue(data)
    group_by_team = {
        row["team_key"]: row["group_key"]
        for row in sql_records(data_dir, "league_groups")
    }
    first_place_totals = Counter()
    for row in season_odds(spark, data_dir).collect():
        assert row.group_key == group_by_team[row.team_key]
        assert len(row.win_chances) == row.games_left + 1
        assert sum(row.win_chances) == pytest.approx(1)
        assert all(0 <= prob <= 1 for prob in [*row.win_chances, row.first_place])
        first_place_totals[row.group_key] += row.first_place
    assert first_place_totals and first_place_totals == pytest.approx(
        dict.fromkeys(first_place_totals, 1)
    )


def test_odds_are_empty_without_forecasts(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, match_rows=[make_match_record("A", "B", "October 5", 21, 7)]
    )
    assert season_odds(spark, data_dir).isEmpty()
