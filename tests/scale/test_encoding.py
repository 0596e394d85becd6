"""Tests for team keys and category codes when the lookup table is too large to broadcast."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from formline.features import matchups
from formline.features.encoding import build_code_tables, with_category_codes
from formline.matches.cleaning import clean_matches
from formline.schemas import STAT_COLUMNS
from formline.session import clone_session
from formline.settings import CUTOFF
from formline.sources.workspace import materialize
from tests.support.compare import assert_same_rows
from tests.support.plans import count_shuffled_rows

ROW_COUNT = 4000


@pytest.fixture(scope="module")
def league(splitting_spark):
    """Return synthetic match rows in which each team plays once, and the team lookup table."""
    spark = clone_session(
        splitting_spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    ids_df = spark.range(ROW_COUNT, numPartitions=2)
    matches_df = ids_df.selectExpr(
        "id AS row_id",
        "concat('T', id) AS team",
        "concat('Team ', id ^ 1) AS opponent",
        "if(id % 2 = 0, '@', NULL) AS home_away",
    )
    game = {
        "season": "2024",
        "week": "1",
        "date": "September 8",
        "time": "1:00PM",
        "result": "T",
    }
    literals = game | dict.fromkeys(STAT_COLUMNS, "7")
    teams_df = ids_df.selectExpr(
        "concat('T', id) AS code", "concat('Team ', id) AS name"
    )
    return (
        matches_df.withColumns(
            {name: F.lit(value) for name, value in literals.items()}
        ),
        teams_df,
    )


def test_match_rows_are_shuffled_only_by_opponent_team_and_game(league):
    shuffled_row_counts = []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    with patch.object(matchups, "materialize", materialize_spy):
        features_df = matchups.matchup_features(*league, CUTOFF)
    assert (
        sum(shuffled_row_counts) + count_shuffled_rows(features_df)
        <= 3 * ROW_COUNT + league[1].count()
    )


def test_encoding_distinct_values_matches_per_row_encoding(league):
    matches_df, teams_df = league

    def name_variant(column, period):
        variants = (
            f"concat('Team ', row_id), concat('T', row_id), 'Unlisted', NULL, {column}"
        )
        return F.expr(f"array({variants})[int(row_id DIV {period} % 5)]")

    overrides = {
        "team": name_variant("team", 1),
        "opponent": name_variant("opponent", 5),
    }
    matches_df = matches_df.filter("row_id < 25").withColumns(overrides)
    cleaned_df = clean_matches(matches_df, teams_df)
    columns = [
        "row_id",
        "team_key",
        "opponent_key",
        "game_key",
        "home_away_code",
        "opp_code",
    ]
    assert_same_rows(
        matchups.matchup_features(matches_df, teams_df, CUTOFF).select(*columns),
        with_category_codes(cleaned_df, build_code_tables(cleaned_df)).select(*columns),
    )
