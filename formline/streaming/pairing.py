"""Incremental join of the two teams' reports of a game as they arrive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.dates import (
    to_calendar_date,
    elapsed_seconds,
    timestamp_ntz_literal,
)
from formline.matches.cleaning import clean_matches
from formline.operators.keyed import lookup
from formline.sources.keyed_table import KeyedTable
from formline.sources.workspace import materialize
from formline.streaming.runner import LiveTable, start_batches

MAX_GAP = timedelta(hours=24)

_REPORT_SCHEMA = (
    "game_date date, game_key string, update_id bigint, scraped_at timestamp_ntz, "
    "team_key string, opponent_key string, team_score double, opponent_score double"
)
_PAIR_SCHEMA = (
    "update_id_a bigint, update_id_b bigint, game_key string, gap_seconds bigint, "
    "scores_agree boolean"
)


def stream_pair_sides(
    updates: DataFrame, teams: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Apply `pair_sides` to a stream of updates, writing each pair in the micro-batch that completes it.

    A stream-stream join would have to keep every report in state indefinitely, or drop late ones.
    Instead, reports are stored in a table sorted by game date, and each micro-batch reads only the
    dates it contains.
    """
    spark = updates.sparkSession
    game_keys = ["game_date", "game_key"]
    report_table = KeyedTable(
        spark,
        f"{folder}/reports",
        _REPORT_SCHEMA,
        [*game_keys, "update_id"],
        sort_by="game_date",
    )
    pair_table = KeyedTable(
        spark, f"{folder}/pairs", _PAIR_SCHEMA, ["update_id_a", "update_id_b"]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        played_df = clean_matches(batch_df, teams).filter(
            F.col("played") & F.isnotnull("game_key")
        )
        played_df = played_df.withColumn("game_date", to_calendar_date("kickoff_at"))
        batch_reports = materialize(played_df.select(*report_table.columns).distinct())
        stored_reports = materialize(report_table.rows_for(batch_reports, game_keys))
        new_reports = lookup(
            batch_reports, stored_reports.select("update_id"), ["update_id"], "anti"
        )
        new_pairs = pair_sides(new_reports, new_reports.union(stored_reports)).union(
            pair_sides(stored_reports, new_reports)
        )
        # Write the pairs first: once the reports are stored, a replayed batch would not see them as new.
        pair_table.upsert(new_pairs, batch_label)
        report_table.upsert(new_reports, batch_label)

    return LiveTable(
        start_batches(updates, folder, process_batch, interval), pair_table.read
    )


def pair_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each game's reports from the smaller team key in `left` to those from the larger in `right`.

    Two reports match if they were scraped at most `MAX_GAP` apart. The join key includes a time
    bucket of that length, so a report is compared only with those in the same or adjacent buckets.
    """
    team = F.col("team_key")
    opponent = F.col("opponent_key")
    bucket = _time_bucket("scraped_at")
    nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1))
    report = F.struct("*")
    side_a = left.filter(team < opponent).select(
        "game_key", bucket.alias("slot"), report.alias("a")
    )
    side_b = right.filter(team > opponent).select(
        "game_key", nearby_buckets.alias("slot"), report.alias("b")
    )
    gap = F.col("b.scraped_at") - F.col("a.scraped_at")
    scores_agree = (F.col("a.team_score") == F.col("b.opponent_score")) & (
        F.col("a.opponent_score") == F.col("b.team_score")
    )
    return (
        side_a.join(side_b, ["game_key", "slot"])
        .filter(F.abs(gap) <= F.lit(MAX_GAP))
        .select(
            F.col("a.update_id").alias("update_id_a"),
            F.col("b.update_id").alias("update_id_b"),
            "game_key",
            elapsed_seconds("a.scraped_at", "b.scraped_at").alias("gap_seconds"),
            scores_agree.alias("scores_agree"),
        )
    )


def _time_bucket(timestamp_column: str) -> Column:
    seconds = elapsed_seconds(timestamp_ntz_literal(datetime.min), timestamp_column)
    return F.floor(seconds / MAX_GAP.total_seconds())
