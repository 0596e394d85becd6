"""Completeness checks for crawled data, and backfilling of missing values from existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import any_of, labels_where, alias_columns
from formline.functions.games import margin
from formline.matches.cleaning import (
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    deduplicate_team_games,
    played_games,
)
from formline.operators.frames import all_not_null, union_tables
from formline.operators.keyed import lookup
from formline.quality.pairing import with_mirror
from formline.schemas import (
    DEFENSE_COLUMNS,
    OFFENSE_COLUMNS,
    SCORE_COLUMNS,
    STAT_COLUMNS,
)

# Maps each statistic reported in both rows of a game to its column in the opponent's row.
_MIRROR_COLUMNS = dict(
    zip(
        (*SCORE_COLUMNS, *OFFENSE_COLUMNS, *DEFENSE_COLUMNS),
        (*reversed(SCORE_COLUMNS), *DEFENSE_COLUMNS, *OFFENSE_COLUMNS),
        strict=True,
    )
)
# Wins, losses and optional ties, as in "4-2" or "4-2-1".
_RECORD_PATTERN = r"^(\d{1,9})-(\d{1,9})(?:-(\d{1,9}))?\z"


def find_missing_schedules(clean_df: DataFrame, teams: DataFrame) -> DataFrame:
    """Find seasons in which a known team appears as an opponent but has no schedule of its own.

    A team is known if its code is in `teams` or it has rows in another season.
    """
    stored_seasons = clean_df.select(*TEAM_SEASON_KEY).distinct()
    known_teams = union_tables(
        [
            stored_seasons.select("team_key"),
            teams.select(F.col("code").alias("team_key")),
        ]
    )
    opponent_seasons = (
        deduplicate_team_games(clean_df, ["season"])
        .groupBy("season", F.col("opponent_key").alias("team_key"))
        .agg(
            F.count("*").alias("games"),
            F.min("kickoff_at").alias("first_kickoff_at"),
            F.max("kickoff_at").alias("last_kickoff_at"),
        )
    )
    missing_seasons = lookup(opponent_seasons, stored_seasons, TEAM_SEASON_KEY, "anti")
    return lookup(missing_seasons, known_teams.distinct(), ["team_key"], "semi")


def find_record_mismatches(clean_df: DataFrame) -> DataFrame:
    """Find team seasons whose stored results differ from the reported record with the most games."""
    reported_counts = [
        F.coalesce(
            F.regexp_extract("record", _RECORD_PATTERN, group).try_cast("bigint"),
            F.lit(0),
        )
        for group in (1, 2, 3)
    ]
    outcomes = {"wins": margin() > 0, "losses": margin() < 0, "ties": margin() == 0}
    reported_record = F.struct(
        "record", *alias_columns(dict(zip(outcomes, reported_counts, strict=True)))
    )
    sort_key = F.when(
        F.col("record").rlike(_RECORD_PATTERN), F.struct(sum(reported_counts), "row_id")
    )
    seasons = (
        played_games(clean_df, ["season", "record"])
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.max_by(reported_record, sort_key).alias("claim"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ],
        )
    )
    diffs = [F.col("claim")[name] - F.col(name) for name in outcomes]
    return seasons.filter(any_of(diff != 0 for diff in diffs)).select(
        *TEAM_SEASON_KEY, "claim.record", *outcomes, sum(diffs).alias("missing_games")
    )


def fill_from_mirrors(clean_df: DataFrame) -> DataFrame:
    """Fill null statistics from the opponent's row, where one team's offense is the other's defense.

    Returns only the deduplicated rows that changed. `filled` lists the backfilled statistics, and
    `complete` flags rows that now have every statistic and can be used for training.
    """
    paired = with_mirror(
        deduplicate_team_games(clean_df, STAT_COLUMNS), list(_MIRROR_COLUMNS)
    )
    mirror_values = {
        name: F.col("mirror")[mirror_name]
        for name, mirror_name in _MIRROR_COLUMNS.items()
    }
    fillable = {
        name: F.isnull(name) & value.isNotNull()
        for name, value in mirror_values.items()
    }
    backfilled = paired.withColumns(
        {name: F.coalesce(name, value) for name, value in mirror_values.items()}
        | {"filled": labels_where(fillable)}
    )
    return backfilled.filter(F.size("filled") > 0).select(
        "row_id",
        *TEAM_GAME_KEY,
        "filled",
        all_not_null(STAT_COLUMNS).alias("complete"),
        *STAT_COLUMNS,
    )
