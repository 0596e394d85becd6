"""Named queries that build and examine the model's features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.features import diagnostics, encoding, history, matchups
from formline.features.form import with_form_and_rest, with_league_fallback
from formline.features.matrix import write_training_matrix
from formline.matches.cleaning import GAME_ORDER
from formline.matches.inputs import (
    read_clean_matches,
    read_parsed_matches,
    read_raw_matches,
    read_teams,
)
from formline.matches.teams import with_canonical_key
from formline.schemas import PREDICTOR_GROUPS, SCORE_COLUMNS, STAT_COLUMNS
from formline.settings import CUTOFF
from formline.sources.tables import read_table, write_dataset
from formline.sources.workspace import materialize, new_scratch_path, short_lived_tables


def matchup_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the model input for every match row: keys, 15 targets and 36 predictors."""
    return matchups.matchup_features(
        read_raw_matches(spark, data_dir), read_teams(spark, data_dir), cutoff
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each row's venue and opponent by rank among the distinct values."""
    matches = read_table(spark, data_dir, "match_rows")
    keyed_df = with_canonical_key(
        matches, "opponent", read_teams(spark, data_dir), "opponent_key"
    )
    encoded_df = encoding.with_category_codes(
        keyed_df, encoding.build_code_tables(keyed_df)
    )
    return encoded_df.select("row_id", *encoding.CATEGORICAL_COLUMNS)


def league_means(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute each statistic's mean up to the cutoff, the fallback for teams with no history."""
    return encoding.league_means(read_parsed_matches(spark, data_dir), cutoff)


def prior_form(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute team form: the trailing three-row mean, else the expanding mean, else league mean."""
    clean_df = materialize(
        read_clean_matches(spark, data_dir).select(
            "team_key", *GAME_ORDER, *STAT_COLUMNS
        )
    )
    form_df = with_form_and_rest(clean_df, STAT_COLUMNS)
    filled_df = with_league_fallback(
        form_df, encoding.league_mean_values(clean_df, cutoff)
    )
    return filled_df.select(
        "row_id", "team_key", "kickoff_at", *PREDICTOR_GROUPS["form"]
    )


def opponent_form(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the opponent's pre-game form for every row, or null if there is no opponent row."""
    return matchups.build_matchup_form(
        read_clean_matches(spark, data_dir), STAT_COLUMNS, cutoff
    ).select(
        "row_id",
        "game_key",
        F.col("row_id_opp").alias("opponent_row_id"),
        *PREDICTOR_GROUPS["opponent_form"],
    )


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' full days since their previous game for every row, clamped to 3..21."""
    rest_df = matchups.build_matchup_rest(read_clean_matches(spark, data_dir))
    return rest_df.select(
        "row_id", "team_key", "kickoff_at", "prev_game_at", *PREDICTOR_GROUPS["rest"]
    )


def training_matrix(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write and return the training and test rows, with predictors and targets as arrays."""
    features_df = matchup_features(spark, data_dir, cutoff)
    return write_training_matrix(
        features_df, cutoff, new_scratch_path(spark, "training-matrix")
    )


def upcoming_matchups(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """List every game after the cutoff with both teams' names, scoring form and rest days."""
    return matchups.upcoming_matchups(
        read_raw_matches(spark, data_dir), read_teams(spark, data_dir), cutoff
    )


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prior results against the same opponent for each team and game."""
    return history.head_to_head_form(read_clean_matches(spark, data_dir))


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' point-in-time form for each published forecast, as of its run's cutoff."""
    forecasts = read_table(spark, data_dir, "forecast_rows")
    return history.features_as_of(
        forecasts, read_clean_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def run_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast run's cutoff and match row counts, to reproduce its train/test split."""
    forecasts = read_table(spark, data_dir, "forecast_rows")
    return history.run_cutoffs(forecasts, read_parsed_matches(spark, data_dir))


def form_fallbacks(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Count how often form comes from the trailing mean, the expanding mean or the league mean."""
    return diagnostics.form_fallbacks(read_clean_matches(spark, data_dir), cutoff)


def form_window_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well form alone predicts each statistic, for several window sizes."""
    return diagnostics.form_window_accuracy(read_clean_matches(spark, data_dir))


def rest_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and mean margin by rest advantage and venue."""
    rest_df = matchups.build_matchup_rest(
        read_clean_matches(spark, data_dir), ["home_away", *SCORE_COLUMNS]
    )
    return diagnostics.rest_advantage(rest_df)


def feature_correlations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute the correlation of each predictor with each statistic on the training set."""
    return diagnostics.feature_correlations(
        matchup_features(spark, data_dir, cutoff), cutoff
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Measure each predictor's drift between the training rows and the rows to be forecast."""
    return diagnostics.feature_drift(matchup_features(spark, data_dir, cutoff), cutoff)
