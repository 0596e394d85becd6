"""Named queries that run the end-to-end jobs on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.ingest.exports import load_match_files
from formline.ingest.history import summarize_history, load_source, read_history
from formline.matches.inputs import read_raw_matches, read_teams
from formline.session import run_concurrently
from formline.settings import CUTOFF, LAST_SEASON
from formline.sources.tables import read_for_parsing, read_table
from formline.sources.workspace import new_scratch_path
