"""Named queries that validate and profile the match table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.matches.cleaning import with_numeric_columns
from formline.matches.inputs import (
    read_clean_matches,
    read_parsed_matches,
    read_raw_matches,
    read_teams,
)
from formline.quality import completeness, names, pairing, validation
from formline.settings import CUTOFF
from formline.sources.workspace import new_scratch_path


def validate_matches(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return one row per match row and violated rule, read back from the quarantine partition."""
    folder = new_scratch_path(spark, "validation")
    quarantined_df = validation.validate_matches(
        read_raw_matches(spark, data_dir), cutoff, folder
    ).quarantined
    return quarantined_df.select(
        "row_id", F.explode("rules").alias("rule"), "team", "season"
    )


def repeated_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (game, team) keys, which would cause fan-out in a plain join."""
    return pairing.find_duplicate_game_keys(read_clean_matches(spark, data_dir))


def mirror_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that only one side reports, or whose two rows disagree."""
    return pairing.find_mirror_mismatches(read_clean_matches(spark, data_dir))


def fill_from_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with missing statistics filled from the opponent's row, so training can use them."""
    return completeness.fill_from_mirrors(read_clean_matches(spark, data_dir))


def missing_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team seasons to refetch: those listed by opponents but missing from the crawl."""
    return completeness.find_missing_schedules(
        read_clean_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def record_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team seasons whose results contradict the listed record, a sign of missing or wrong games."""
    return completeness.find_record_mismatches(read_clean_matches(spark, data_dir))


def unknown_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team and opponent spellings missing from the lookup table, with usage counts."""
    return names.find_unknown_team_names(
        read_parsed_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def resolve_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose lookup table entries for former and misspelled names, based on unpaired games."""
    return names.resolve_team_aliases(read_clean_matches(spark, data_dir))
