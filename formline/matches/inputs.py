"""Read the match table from a data directory at each stage of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.matches.cleaning import clean_matches, parse_matches
from formline.sources.tables import read_for_parsing, read_table


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the team lookup table."""
    return read_table(spark, data_dir, "team_names")


def read_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match rows as raw scraped strings."""
    return read_for_parsing(spark, data_dir, "match_rows")


def read_parsed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match rows with numeric columns and kickoff times parsed."""
    return parse_matches(read_raw_matches(spark, data_dir))


def read_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed match rows with team and game keys added."""
    return clean_matches(read_raw_matches(spark, data_dir), read_teams(spark, data_dir))
