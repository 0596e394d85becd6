"""Test rolling form, rest days and the opponent join against hand-computed values."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from formline.features import queries
from formline.features.form import (
    EXPANDING_WINDOW,
    trailing_mean_name,
    with_trailing_means,
)
from formline.features.matchups import matchup_features
from formline.matches.cleaning import parse_matches
from formline.matches.queries import kickoff_times
from formline.schemas import PREDICTOR_GROUPS, STAT_COLUMNS
from formline.settings import CUTOFF
from formline.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import make_match_record, match_rows, team_names

# The ten team scores before the cutoff average 22.
SCHEDULES = [
    make_match_record("AAA", "Birch Bees", "September 7", 10, 0, time="8:20PM ET"),
    make_match_record("AAA", "Birch Bees", "September 14", 20, 0),
    make_match_record("AAA", "Bye Week", None),
    make_match_record("AAA", "Strangers", "September 16", 30, 0),
    make_match_record("AAA", None, "October 26", 40, 0),
    *[
        make_match_record("AAA", "Strangers", f"November {day}")
        for day in (2, 9, 16, 23)
    ],
    make_match_record(
        "BBB", "Alder Ants", "September 7", 6, 0, time="8:20PM ET", home_away="@"
    ),
    make_match_record("BBB", "AAA", "September 14", 14, 0, home_away="N"),
    make_match_record("BBB", "AAA", "September 14", 16, 0, home_away="N"),
    make_match_record("CCC", "Strangers", "September 7", 10, "1e308"),
    make_match_record("CCC", "Strangers", "September 14", "inf", "1.5e308"),
    make_match_record("CCC", "Strangers", "September 21", 30, 0),
    make_match_record("CCC", "Strangers", "September 28", 44, 0),
]


@pytest.fixture(scope="module")
def column_of(spark):
    """Return a getter for a team's feature values, in row ID order, excluding null kickoffs."""
    teams_df = team_names(spark, AAA="Alder Ants", BBB="Birch Bees")
    records = [record | {"offense_turnovers": None} for record in SCHEDULES]
    features_df = matchup_features(match_rows(spark, records), teams_df, CUTOFF)
    rows = features_df.dropna(subset="kickoff_at").orderBy("row_id").collect()
    return lambda team, name: [row[name] for row in rows if row.team_key == team]


def test_form_falls_back_from_rolling_to_expanding_mean(column_of):
    assert column_of("AAA", "team_score_rolling") == [22, 10, 15, 20, 30, 35, 40, 25]


def test_form_skips_infinities_and_does_not_overflow(column_of):
    assert column_of("CCC", "team_score_rolling") == [22, 10, 10, 20]
    assert column_of("CCC", "opponent_score_rolling")[2] == pytest.approx(1.25e308)


def test_form_defaults_to_zero_for_all_null_statistic(column_of):
    assert set(column_of("AAA", "offense_turnovers_rolling")) == {0.0}


def test_rest_days_are_floored_and_clipped_between_3_and_21(column_of):
    assert column_of("AAA", "rest_days") == [None, 6, 3, 21, 7, 7, 7, 7]


def test_opponent_join_deduplicates_keeping_last_row(column_of):
    assert column_of("BBB", "team_score_rolling") == [22, 6, 10]
    assert column_of("AAA", "team_score_rolling_opp") == [22, 10, *[None] * 6]
    assert column_of("AAA", "rest_days_opp") == [None, 3, *[None] * 6]
    assert column_of("BBB", "team_score_rolling_opp") == [22, 10, 10]


def test_context_features_are_encoded_over_full_table(column_of):
    assert column_of("BBB", "home_away_code") == [0, 1, 1]
    assert column_of("AAA", "opp_code")[:4] == [1, 1, 3, -1]
    assert (column_of("AAA", "day_code")[0], column_of("AAA", "hour")[0]) == (6, 20)


def test_trailing_means_are_partitioned_by_all_keys(spark):
    parsed_df = parse_matches(match_rows(spark, SCHEDULES)).where("team = 'BBB'")
    history_df = with_trailing_means(
        parsed_df, ["team_score"], [1], keys=["team", "home_away"]
    )
    means_df = history_df.select(
        "team_score",
        *[trailing_mean_name("team_score", n) for n in (1, EXPANDING_WINDOW)],
    )
    assert_same_rows(
        means_df, [(6.0, None, None), (14.0, None, None), (16.0, 14.0, 14.0)]
    )


@pytest.mark.parametrize("column", ["row_id", "time", "offense_turnovers", "name"])
def test_missing_required_column_is_named_in_error(spark, column):
    matches_df = match_rows(spark, SCHEDULES)
    teams_df = team_names(spark)
    with pytest.raises(ValueError, match=f"lacks required columns: {column}"):
        matchup_features(matches_df.drop(column), teams_df.drop(column), CUTOFF)


def test_predictors_are_independent_of_input_order_and_future_results(
    spark, awkward_dir
):
    matches_df, teams_df = (
        read_table(spark, awkward_dir, name) for name in ("match_rows", "team_names")
    )
    is_edited = (F.col("date") == "December 14") & (F.col("season") == "2025")
    edits = {
        name: F.when(is_edited, "99").otherwise(F.col(name)) for name in STAT_COLUMNS
    }
    edited_df = (
        matches_df.withColumns(edits)
        .repartition(5)
        .sortWithinPartitions(F.desc("row_id"))
    )
    before_df, after_df = (
        matchup_features(df, teams_df, CUTOFF)
        .where("kickoff_at < TIMESTAMP_NTZ '2025-12-14 00:00:00'")
        .select("row_id", *PREDICTOR_GROUPS["form"], *PREDICTOR_GROUPS["opponent_form"])
        for df in (matches_df, edited_df)
    )
    assert_same_rows(after_df, before_df)


def test_queries_prune_unused_columns(spark, sample_dir, capsys):
    kickoff_times(spark, sample_dir).explain("formatted")
    assert (
        "struct<row_id:bigint,date:string,time:string,season:string>"
        in capsys.readouterr().out
    )


def test_feature_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, capsys
):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def explain_and_get_writer(df):
        df.explain()
        return original_write(df)

    with patch.object(dataframe_cls, "write", property(explain_and_get_writer)):
        queries.prior_form(spark, sample_dir).explain()
        queries.matchup_features(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "match_rows.parquet" in plans and "Window" in plans
    for operator in (
        "Python",
        "InPandas",
        "InArrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert operator not in plans
