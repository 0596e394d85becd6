"""Named queries over stored pages and CSV exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formline.ingest import crawls, exports, refetches
from formline.settings import CUTOFF, LAST_SEASON
from formline.sources.tables import read_for_parsing, read_table
from formline.sources.workspace import new_scratch_path


def ingest_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetches into a schedule store in daily batches and return a summary per URL."""
    pages = read_for_parsing(spark, data_dir, "site_pages")
    return crawls.ingest_new_pages(pages, new_scratch_path(spark, "schedules")).ledger()


def stale_schedules(
    spark: SparkSession, data_dir: str, now: datetime = CUTOFF
) -> DataFrame:
    """Return the schedules to refetch because a game has ended since their last fetch."""
    return refetches.stale_schedules(
        read_for_parsing(spark, data_dir, "site_pages"), now
    )


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added or changed by each refetch of a schedule, ready to be merged."""
    return refetches.page_changes(read_for_parsing(spark, data_dir, "site_pages"))


def load_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV exports into the match schema, excluding malformed records."""
    files = read_for_parsing(spark, data_dir, "match_files")
    return exports.load_match_files(files, new_scratch_path(spark, "exports")).accepted


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export, to find numeric columns that contain text."""
    return exports.infer_file_schemas(read_for_parsing(spark, data_dir, "match_files"))
