"""Tests that table updates are idempotent and independent of batching and order."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from formline.forecasts.serving import publish_run, get_serving_table
from formline.functions.dates import timestamp_ntz_literal
from formline.ingest.refetches import page_changes, stale_schedules
from formline.settings import CUTOFF
from formline.sources.tables import read_table
from tests.support.awkward import FORECAST_RUN_TIMES
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.league import render_schedule_page, site_pages
from tests.support.tables import make_match_record, table, update


def test_publish_run_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    forecasts_df = read_table(spark, awkward_dir, "forecast_rows")
    serving_table = get_serving_table(spark, str(tmp_path))
    for run_at in (*reversed(FORECAST_RUN_TIMES), FORECAST_RUN_TIMES[1]):
        publish_run(
            forecasts_df.filter(F.col("run_at") == timestamp_ntz_literal(run_at)),
            serving_table,
        )
    assert_matches_sql(serving_table.read(), awkward_dir, "publish_latest_forecasts")


def test_schedule_stays_stale_when_latest_fetch_failed(spark):
    early = datetime(2025, 10, 1)
    late = datetime(2025, 10, 9)
    unplayed_html = render_schedule_page([make_match_record("AAA", "BBB", "October 5")])
    played_html = render_schedule_page(
        [make_match_record("BBB", "AAA", "October 5", 3, 7)]
    )
    failed_url, refreshed_url = (
        f"https://league.test/teams/{code}/2025.htm" for code in ("aaa", "bbb")
    )
    fetches = [
        {"page_id": 1, "url": failed_url, "fetched_at": early, "html": unplayed_html},
        {
            "page_id": 2,
            "url": failed_url,
            "fetched_at": late,
            "html": "<h1>Too many requests</h1>",
        },
        {
            "page_id": 3,
            "url": refreshed_url,
            "fetched_at": early,
            "html": unplayed_html,
        },
        {"page_id": 4, "url": refreshed_url, "fetched_at": late, "html": played_html},
    ]
    stale_df = stale_schedules(table(spark, "site_pages", fetches), CUTOFF)
    assert collect_tuples(stale_df) == [
        (failed_url, 1, early, 1, datetime(2025, 10, 5, 13))
    ]
