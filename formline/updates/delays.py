"""Latency of results in the feed, used to decide when to schedule forecast runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.dates import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    elapsed_seconds,
    to_local_time,
)
from formline.functions.games import kicks_off_by
from formline.matches.cleaning import parse_matches
from formline.operators.frames import all_not_null
from formline.schemas import STAT_COLUMNS


def compute_result_delays(updates: DataFrame, since: datetime) -> DataFrame:
    """Aggregate by game date the hours from kickoff until each side's score and full box score arrive.

    Games up to `since`, the start of the feed, are excluded because their updates are only corrections.
    """
    delay_hours = (
        elapsed_seconds("kickoff_at", to_local_time("received_at")) / SECONDS_PER_HOUR
    )
    side_delays = (
        parse_matches(updates)
        .filter(~kicks_off_by(since))
        .groupBy("team", "opponent", to_calendar_date("kickoff_at").alias("game_date"))
        .agg(
            F.min(F.when(F.col("played"), delay_hours)).alias("to_score"),
            F.min(F.when(all_not_null(STAT_COLUMNS), delay_hours)).alias(
                "to_box_score"
            ),
        )
    )
    return side_delays.groupBy("game_date").agg(
        F.count("*").alias("sides"),
        F.count("to_score").alias("with_score"),
        F.count("to_box_score").alias("with_box_score"),
        F.avg("to_score").alias("mean_hours_to_score"),
        F.max("to_score").alias("max_hours_to_score"),
        F.avg("to_box_score").alias("mean_hours_to_box_score"),
    )
