"""Tests for pairing match rows with their opponent rows at scale."""

from __future__ import annotations

from formline.features.form import with_opponent_columns
from tests.support.plans import count_shuffled_rows, without_broadcasts


def test_regular_games_are_shuffled_once_and_edge_cases_pair_correctly(splitting_spark):
    edge_cases = {
        "thrice": "ABB",
        "twice": "AA",
        "alone": "A",
        "itself": "CC",
        None: "AB",
    }
    games = edge_cases | {f"game {i}": "AB" for i in range(500)}
    game_teams = [(game, team) for game, teams in games.items() for team in teams]
    opponents = {"A": "B", "B": "A", "C": "C"}
    matches_df = without_broadcasts(splitting_spark).createDataFrame(
        [
            (row_id, game, team, opponents[team])
            for row_id, (game, team) in enumerate(game_teams)
        ],
        "row_id bigint, game_key string, team_key string, opponent_key string",
    )
    paired_df = with_opponent_columns(matches_df, ["row_id"], ["row_id"])
    assert count_shuffled_rows(paired_df) < 1.1 * len(game_teams)
    opponent_row_ids = [row.row_id_opp for row in paired_df.orderBy("row_id").collect()]
    assert opponent_row_ids[:10] == [2, 0, 0, None, None, None, 7, 7, None, None]
    assert opponent_row_ids[10:] == [
        row_id ^ 1 for row_id in range(10, len(game_teams))
    ]
