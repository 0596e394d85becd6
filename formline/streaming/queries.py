"""Named queries that run each stream over all available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.matches.inputs import read_raw_matches, read_teams
from formline.settings import CUTOFF, RESCORE_CUTOFF
from formline.sources.tables import read_table, stream_table
from formline.sources.workspace import new_scratch_path
from formline.streaming import form, matches, monitor, pages, pairing, scoreboard


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live match table, using the latest successful fetch of each schedule URL."""
    fetches = stream_table(spark, data_dir, "site_pages")
    return pages.stream_ingest_pages(
        fetches, new_scratch_path(spark, "live-pages")
    ).finish()


def stream_upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries upserted from the feed, handling late and duplicate updates."""
    return matches.stream_upsert_matches(
        read_raw_matches(spark, data_dir),
        _read_update_stream(spark, data_dir),
        new_scratch_path(spark, "live-matches"),
    ).finish()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current three-game form after applying all results and corrections."""
    return form.stream_team_form(
        read_raw_matches(spark, data_dir),
        _read_update_stream(spark, data_dir),
        new_scratch_path(spark, "live-form"),
    ).finish()


def stream_pair_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both teams' reports of a game within a one-day window and check that the scores agree."""
    return pairing.stream_pair_sides(
        _read_update_stream(spark, data_dir),
        read_teams(spark, data_dir),
        new_scratch_path(spark, "live-pairs"),
    ).finish()


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast run's weekly accuracy, evaluated against the results in the feed."""
    forecasts = read_table(spark, data_dir, "forecast_rows")
    return scoreboard.stream_forecast_accuracy(
        _read_update_stream(spark, data_dir),
        forecasts,
        new_scratch_path(spark, "live-scoreboard"),
    ).finish()


def stream_scrape_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: volume, late arrivals, undated entries and incomplete box scores."""
    folder = new_scratch_path(spark, "live-monitor")
    return monitor.stream_scrape_monitor(
        _read_update_stream(spark, data_dir), folder
    ).finish()


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "match_updates")
