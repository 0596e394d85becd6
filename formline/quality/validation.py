"""Row-level validation rules for the match table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import any_of, labels_where
from formline.functions.games import is_played, kicks_off_by, margin
from formline.functions.text import null_if_missing
from formline.matches.cleaning import parse_matches
from formline.schemas import SCORE_COLUMNS, STAT_COLUMNS
from formline.session import run_concurrently
from formline.sources.tables import QuarantineSplit, write_with_quarantine

# Markers of schedule rows that are not games, and so are expected to have no kickoff.
BYE_OPPONENT = "Bye Week"
DIVIDER_DATE = "Playoffs"

_COUNT_COLUMNS = (
    *SCORE_COLUMNS,
    *(name for name in STAT_COLUMNS if "first_downs" in name or "turnovers" in name),
)
_YARDS_COLUMN_TEMPLATES = ("offense_{}_yards", "defense_{}_yards_allowed")
_YARDS_TOLERANCE = 0.001


def parse_matches_with_raw(matches: DataFrame) -> DataFrame:
    """Apply `parse_matches`, preserving each row's raw values in the `scraped` struct."""
    return parse_matches(matches.withColumn("scraped", F.struct(*matches.columns)))


def with_rule_violations(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a `rules` column to the raw rows, listing the rules that each row violates."""
    is_non_game = F.col("opponent").eqNullSafe(BYE_OPPONENT) | F.col("date").eqNullSafe(
        DIVIDER_DATE
    )
    expected_result = F.when(margin() > 0, "W").when(margin() < 0, "L").otherwise("T")

    def is_unparseable(statistic: str) -> Column:
        return F.isnull(statistic) & null_if_missing(f"scraped.{statistic}").isNotNull()

    def has_yards_mismatch(template: str) -> Column:
        expected_total = F.col(template.format("passing")) + F.col(
            template.format("rushing")
        )
        return (
            F.abs(F.col(template.format("total")) - expected_total) > _YARDS_TOLERANCE
        )

    rules = {
        "bad_number": any_of(map(is_unparseable, STAT_COLUMNS)),
        "bad_season": F.isnull("season"),
        "bad_kickoff": F.isnull("kickoff_at") & ~is_non_game,
        "missing_score": kicks_off_by(cutoff) & ~is_played(),
        "negative_count": F.least(*_COUNT_COLUMNS) < 0,
        "result_mismatch": is_played() & ~F.col("result").eqNullSafe(expected_result),
        "yards_mismatch": any_of(map(has_yards_mismatch, _YARDS_COLUMN_TEMPLATES)),
    }
    return parse_matches_with_raw(matches).select(
        "scraped.*", labels_where(rules).alias("rules")
    )


def validate_matches(
    matches: DataFrame, cutoff: datetime, folder: str
) -> QuarantineSplit:
    """Write the rows to `<folder>/validated`, quarantining those that violate any rule."""
    violations = F.when(F.size("rules") > 0, F.col("rules"))
    validated_df = with_rule_violations(matches, cutoff).withColumn("rules", violations)
    split = write_with_quarantine(validated_df, "rules", folder, "validated")
    count_actions = [matches.count, split.accepted.count, split.quarantined.count]
    input_count, accepted_count, quarantined_count = run_concurrently(
        matches.sparkSession, count_actions
    )
    if accepted_count + quarantined_count != input_count:
        raise RuntimeError(
            f"read {input_count} rows, but accepted {accepted_count} and quarantined {quarantined_count}"
        )
    return split
