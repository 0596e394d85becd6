"""Named queries on results, team strength and league structure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formline.league import elo, groups, ratings, results, similar
from formline.matches.inputs import read_clean_matches
from formline.settings import CUTOFF


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each game's two mirrored rows into one record with home team, scores and winner."""
    return results.game_results(read_clean_matches(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record, points, longest win streak and strength of schedule."""
    return results.season_standings(read_clean_matches(spark, data_dir))


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring margin per season, adjusted for opponent strength."""
    return ratings.adjusted_ratings(read_clean_matches(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly Elo rating, a long-term complement to three-game form."""
    return elo.elo_ratings(read_clean_matches(spark, data_dir))


def league_groups(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Infer each team's league from its games, and compute that league's mean score."""
    return groups.league_groups(read_clean_matches(spark, data_dir), cutoff)


def similar_matchups(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Find the five past games most similar to each upcoming game, by both teams' form."""
    return similar.similar_matchups(read_clean_matches(spark, data_dir), cutoff)
