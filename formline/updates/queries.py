"""Named queries that apply the feed of re-scraped entries in one batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formline.features.encoding import league_mean_values
from formline.features.matchups import team_feature_names
from formline.matches.inputs import read_parsed_matches, read_raw_matches, read_teams
from formline.schemas import ENTRY_KEY, SCORE_COLUMNS, of_opponent
from formline.session import run_concurrently
from formline.settings import CUTOFF
from formline.sources.tables import read_for_parsing, read_table
from formline.sources.workspace import new_scratch_path
from formline.updates import delays
from formline.updates.versions import write_match_versions


def match_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of re-scraped entries, with validity intervals, changed columns and scores."""
    versions = write_match_versions(
        read_table(spark, data_dir, "match_rows"),
        read_table(spark, data_dir, "match_updates"),
        new_scratch_path(spark, "history"),
    )
    return versions.select(
        *ENTRY_KEY,
        "version",
        "update_id",
        "valid_from",
        "valid_to",
        "changed_columns",
        *SCORE_COLUMNS,
    )


def result_delays(
    spark: SparkSession, data_dir: str, since: datetime = CUTOFF
) -> DataFrame:
    """Return score and box score latency in hours since kickoff, by game date, to schedule forecasts."""
    return delays.compute_result_delays(
        read_for_parsing(spark, data_dir, "match_updates"), since
    )
