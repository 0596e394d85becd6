"""Staleness checks and change detection for refetched schedules."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.dates import to_local_time, timestamp_ntz_literal
from formline.functions.urls import schedule_season, team_from_url
from formline.ingest.crawls import parse_schedule_fetches
from formline.ingest.links import FETCH_ORDER, current_copies
from formline.ingest.schedules import schedule_rows
from formline.matches.cleaning import parse_matches
from formline.operators.keyed import dedup_keep_last, lookup
from formline.operators.membership import rows_among
from formline.operators.sequences import scan_in_order
from formline.schemas import CELL_COLUMNS, MATCH_COLUMNS
from formline.sources.workspace import materialize

# A page fetched at least this long after kickoff is expected to include the result.
GAME_DURATION = timedelta(hours=4)

# Unique key of an entry within one team's page for one season.
_ENTRY_KEYS = ("week", "opponent")


def stale_schedules(pages: DataFrame, now: datetime) -> DataFrame:
    """Return schedule URLs missing results of games that ended after the last successful fetch.

    Only these URLs need refetching. Later failed fetches are ignored because they contain no
    results. URLs that never returned a schedule are reported by `rejected_pages`.
    """
    successful = _get_successful_fetches(pages)
    is_active_season = schedule_season("url") >= F.year("fetched_at") - 1
    latest_ids = current_copies(successful).filter(is_active_season).select("page_id")
    tables = lookup(successful, latest_ids, ["page_id"], "semi")
    games = parse_matches(
        _with_team_and_season(schedule_rows(tables, ["url", *FETCH_ORDER]))
    )
    ended_at = F.col("kickoff_at") + F.lit(GAME_DURATION)
    ended_since_fetch = (to_local_time("fetched_at") < ended_at) & (
        ended_at <= timestamp_ntz_literal(now)
    )
    return (
        games.filter(ended_since_fetch & ~F.col("played"))
        .groupBy("url", "page_id", "fetched_at")
        .agg(
            F.count("*").alias("results_due"),
            F.min("kickoff_at").alias("first_kickoff_at"),
        )
    )


def page_changes(pages: DataFrame) -> DataFrame:
    """Return the entries `added` or `changed` between consecutive successful fetches of a URL.

    The rows can be merged into a `MatchStore`, using `page_id` as the `update_id`.
    """
    tables = _get_successful_fetches(pages)
    fetches = scan_in_order(
        tables.select("url", *FETCH_ORDER),
        ["url"],
        FETCH_ORDER,
        recent=lambda window: {"previous_id": F.lag("page_id").over(window)},
        reach=1,
    )
    # Hint sort-merge joins below: fetches of one page compress so well that Spark, estimating
    # from file size, would broadcast far more data than fits in memory.
    refetches = materialize(fetches.dropna(subset="previous_id"))
    page_ids = refetches.select(
        F.explode(F.array("page_id", "previous_id")).alias("page_id")
    )
    rows = schedule_rows(
        rows_among(tables, page_ids.hint("merge"), ["page_id"]), ["page_id"]
    )
    entries = materialize(dedup_keep_last(rows, ["page_id", *_ENTRY_KEYS], ["row_idx"]))

    cells = F.array(*CELL_COLUMNS)
    before = entries.select(
        F.col("page_id").alias("previous_id"), *_ENTRY_KEYS, cells.alias("before")
    )
    after = lookup(entries, refetches.hint("merge"), ["page_id"], "inner")
    joined = lookup(
        after, before.hint("merge"), ["previous_id", *_ENTRY_KEYS], nulls_equal=True
    )
    return _with_team_and_season(
        joined.filter(~cells.eqNullSafe(F.col("before")))
    ).select(
        "page_id",
        F.col("fetched_at").alias("scraped_at"),
        F.when(F.isnull("before"), "added").otherwise("changed").alias("change"),
        *MATCH_COLUMNS,
    )


def _get_successful_fetches(pages: DataFrame) -> DataFrame:
    return materialize(parse_schedule_fetches(pages).filter(F.isnull("failure")))


def _with_team_and_season(df: DataFrame) -> DataFrame:
    season = schedule_season("url").cast("string")
    return df.withColumns({"team": team_from_url("url"), "season": season})
