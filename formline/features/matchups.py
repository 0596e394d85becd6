"""Model input: 15 targets and 36 predictors for every match row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from formline.features.encoding import (
    CATEGORICAL_COLUMNS,
    encode_matches,
    league_mean_values,
)
from formline.features.form import (
    with_form_and_rest,
    with_league_fallback,
    with_opponent_columns,
)
from formline.features.matrix import split_train_test
from formline.functions.dates import to_calendar_date, timestamp_ntz_literal
from formline.functions.games import game_key, kicks_off_by
from formline.matches.cleaning import (
    ROW_KEY_COLUMNS,
    with_calendar_features,
    clean_matches,
)
from formline.matches.teams import with_display_name
from formline.operators.frames import require_columns
from formline.schemas import (
    PREDICTOR_COLUMNS,
    SCORE_COLUMNS,
    STAT_COLUMNS,
    of_opponent,
    rolling,
)
from formline.session import configure_wide_row_codegen, run_concurrently
from formline.sources.workspace import materialize, drop_materialized

_ID_COLUMNS = (
    "row_id",
    "season",
    "week",
    "kickoff_at",
    "team_key",
    "opponent_key",
    "game_key",
)
_RAW_COLUMNS = ("team", "opponent", "home_away")
FEATURE_COLUMNS = (*_ID_COLUMNS, "target", *STAT_COLUMNS, *PREDICTOR_COLUMNS)


def team_feature_names(statistics: Sequence[str]) -> list[str]:
    """Return a team's pre-game feature column names, which are also joined to its opponent."""
    return [*map(rolling, statistics), "rest_days"]


@dataclass(frozen=True)
class Features:
    """Materialized feature rows, plus the state needed to encode new rows consistently."""

    rows: DataFrame
    cutoff: datetime
    league_means: Mapping[str, float]
    codes: Mapping[str, DataFrame]

    @property
    def train(self) -> DataFrame:
        """The rows up to the cutoff with no null statistics."""
        return split_train_test(self.rows, self.cutoff)[0]

    @property
    def test(self) -> DataFrame:
        """All rows after the cutoff."""
        return split_train_test(self.rows, self.cutoff)[1]


def matchup_features(
    matches: DataFrame, teams: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return keys, targets and predictors for every scraped row, even duplicate or undated ones.

    League means are computed up to `cutoff`. Raises ValueError if an input is missing a column.
    """
    team_features_df, code_tables, (means,) = _build_team_features(
        matches, teams, [cutoff]
    )
    return with_league_fallback(_with_matchup_features(team_features_df), means).select(
        *FEATURE_COLUMNS
    )


def build_features(matches: DataFrame, teams: DataFrame, cutoff: datetime) -> Features:
    """Build `matchup_features` for models, materialized for reuse and keeping the scraped names."""
    return build_features_at(matches, teams, [cutoff])[0]


def build_features_at(
    matches: DataFrame, teams: DataFrame, cutoffs: Sequence[datetime]
) -> list[Features]:
    """Build `Features` for several cutoffs, sharing all computation except the league means."""
    team_features_df, code_tables, means_by_cutoff = _build_team_features(
        matches, teams, cutoffs, [*_RAW_COLUMNS, "played"]
    )
    features_df = materialize(_with_matchup_features(team_features_df))
    drop_materialized(team_features_df)
    return [
        Features(with_league_fallback(features_df, means), cutoff, means, code_tables)
        for cutoff, means in zip(cutoffs, means_by_cutoff, strict=True)
    ]


def _build_team_features(
    matches: DataFrame,
    teams: DataFrame,
    cutoffs: Sequence[datetime],
    passthrough_columns: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, DataFrame], list[dict[str, float]]]:
    """Return materialized team form and rest, the code tables, and league means per cutoff."""
    require_columns(matches, ["row_id"], "the match table")
    configure_wide_row_codegen(matches.sparkSession)
    clean_df, code_tables = encode_matches(matches, teams)
    # The game key duplicates data from three other columns, so add it after the shuffle by team.
    game_key_expr = game_key("team_key", "opponent_key", "kickoff_at")
    id_columns = [name for name in _ID_COLUMNS if name != "game_key"]
    clean_df = materialize(
        clean_df.select(
            *id_columns,
            *passthrough_columns,
            *CATEGORICAL_COLUMNS,
            "target",
            *STAT_COLUMNS,
        )
    )
    team_features_df, *means_by_cutoff = run_concurrently(
        matches.sparkSession,
        [
            lambda: materialize(
                with_form_and_rest(clean_df, STAT_COLUMNS).withColumn(
                    "game_key", game_key_expr
                )
            ),
            *[partial(league_mean_values, clean_df, cutoff) for cutoff in cutoffs],
        ],
    )
    drop_materialized(clean_df)
    return team_features_df, code_tables, means_by_cutoff


def _with_matchup_features(team_features_df: DataFrame) -> DataFrame:
    """Add the opponent and calendar predictors, without applying the league fallback."""
    return with_calendar_features(
        with_opponent_columns(team_features_df, team_feature_names(STAT_COLUMNS))
    )


def build_matchup_form(
    clean_df: DataFrame,
    statistics: Sequence[str],
    cutoff: datetime,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build team and opponent form and rest, for jobs that need only a subset of the predictors.

    The result also includes the keys, `kickoff_at`, the team and opponent row ids, the raw
    `statistics` and `passthrough_columns`.
    """
    clean_df = materialize(
        clean_df.select(*ROW_KEY_COLUMNS, *statistics, *passthrough_columns)
    )
    opponent_columns = ["row_id", *team_feature_names(statistics)]
    paired_df, means = run_concurrently(
        clean_df.sparkSession,
        [
            lambda: with_opponent_columns(
                with_form_and_rest(clean_df, statistics), opponent_columns
            ),
            lambda: league_mean_values(clean_df, cutoff, statistics),
        ],
    )
    return with_league_fallback(paired_df, means)


def build_matchup_rest(
    clean_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the keys, `passthrough_columns`, `prev_game_at`, `rest_days` and `rest_days_opp`."""
    return with_opponent_columns(
        with_form_and_rest(clean_df.select(*ROW_KEY_COLUMNS, *passthrough_columns), ()),
        ["rest_days"],
    )


def upcoming_matchups(
    matches: DataFrame, teams: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return every row after the cutoff with both teams' full names, scoring form and rest days."""
    clean_df = clean_matches(matches, teams)
    clean_df = materialize(
        clean_df.select(*_ID_COLUMNS, "team", "opponent", *SCORE_COLUMNS)
    )
    feature_columns = team_feature_names(SCORE_COLUMNS)
    # Both rows of a game share a date, so filtering by the cutoff date drops no opponent rows.
    is_on_or_after_cutoff_date = to_calendar_date("kickoff_at") >= to_calendar_date(
        timestamp_ntz_literal(cutoff)
    )
    upcoming_df = with_opponent_columns(
        with_form_and_rest(clean_df, SCORE_COLUMNS).filter(is_on_or_after_cutoff_date),
        feature_columns,
    )
    upcoming_df = with_league_fallback(
        upcoming_df.filter(~kicks_off_by(cutoff)),
        league_mean_values(clean_df, cutoff, SCORE_COLUMNS),
    )
    upcoming_df = with_display_name(upcoming_df, "team", teams, "team_name")
    upcoming_df = with_display_name(upcoming_df, "opponent", teams, "opponent_name")
    game_columns = [
        "row_id",
        "game_key",
        "season",
        "week",
        "kickoff_at",
        "team_name",
        "opponent_name",
    ]
    return upcoming_df.select(
        *game_columns, *feature_columns, *map(of_opponent, feature_columns)
    )
