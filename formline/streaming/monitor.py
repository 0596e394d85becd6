"""Hourly health metrics for the scrape feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import alias_columns
from formline.functions.dates import to_calendar_date
from formline.matches.cleaning import parse_matches
from formline.operators.frames import all_not_null
from formline.operators.keyed import lookup
from formline.schemas import STAT_COLUMNS, fields
from formline.sources.keyed_table import KeyedTable
from formline.sources.workspace import materialize
from formline.streaming.runner import LiveTable, start_batches

LATENESS_THRESHOLD = timedelta(hours=1)

_DEDUP_KEY = ("day", "update_id")
_DEDUP_STATE_SCHEMA = "day date, update_id bigint"


def stream_scrape_monitor(
    updates: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Count distinct updates per hour: total, late, undated, played and incomplete.

    An update is counted in the hour it was scraped, however late it arrives. The streaming query
    is stateless: IDs are deduplicated against a table bucketed by scrape date, and each
    micro-batch reads only the dates it contains.
    """
    played = F.col("played")
    metrics = {
        "updates": F.lit(True),
        "late_updates": F.col("received_at") - F.col("scraped_at")
        > F.lit(LATENESS_THRESHOLD),
        "undated_updates": F.isnull("kickoff_at"),
        "played_updates": played,
        "incomplete_updates": played & ~all_not_null(STAT_COLUMNS),
    }
    spark = updates.sparkSession
    schema = f"window_start timestamp_ntz, {fields(metrics, 'bigint')}"
    hourly_table = KeyedTable(spark, f"{folder}/hours", schema, ["window_start"])
    dedup_table = KeyedTable(
        spark,
        f"{folder}/seen",
        _DEDUP_STATE_SCHEMA,
        _DEDUP_KEY,
        bucket_by="day",
        sort_by="day",
    )

    def sum_by_hour(df: DataFrame) -> DataFrame:
        sums = {name: F.sum(F.col(name).cast("bigint")) for name in metrics}
        return df.groupBy("window_start").agg(*alias_columns(sums)).fillna(0)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_updates = materialize(
            lookup(
                batch_df, dedup_table.rows_for(batch_df), _DEDUP_KEY, "anti"
            ).distinct()
        )
        # Write the counts first: once the IDs are stored, a replayed batch would find no new updates.
        hourly_table.merge(sum_by_hour(new_updates), sum_by_hour, batch_label)
        dedup_table.upsert(new_updates, batch_label)

    flags_df = parse_matches(updates).select(
        "update_id",
        to_calendar_date("scraped_at").alias("day"),
        F.window("scraped_at", "1 hour").start.alias("window_start"),
        *alias_columns(metrics),
    )
    return LiveTable(
        start_batches(flags_df, folder, process_batch, interval), hourly_table.read
    )
