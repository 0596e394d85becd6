"""Named queries for model training, inference and evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formline.features.matchups import Features, build_features
from formline.matches.inputs import read_raw_matches, read_teams
from formline.schemas import SCORE_COLUMNS
from formline.settings import (
    BACKTEST_CUTOFF,
    CUTOFF,
    RESCORE_CUTOFF,
    TUNING_CUTOFF,
    TUNING_END,
    WALK_FORWARD_YEARS,
)
from formline.sources.tables import read_table
from formline.sources.workspace import new_scratch_path


def _load_features(spark: SparkSession, data_dir: str, cutoff: datetime) -> Features:
    return build_features(
        read_raw_matches(spark, data_dir), read_teams(spark, data_dir), cutoff
    )
