"""Tests for streaming queries with out-of-order micro-batches and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from formline.sources.tables import read_table, stream_table
from formline.streaming.form import stream_team_form
from formline.streaming.matches import stream_upsert_matches
from formline.streaming.monitor import stream_scrape_monitor
from formline.streaming.pages import stream_ingest_pages
from formline.streaming.pairing import stream_pair_sides
from formline.streaming.scoreboard import stream_forecast_accuracy
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.tables import make_match_record, update, write_table


@pytest.fixture
def stored(spark, awkward_dir):
    return lambda table_name: read_table(spark, awkward_dir, table_name)


def test_monitor_counts_late_and_out_of_order_scrapes_once_without_state(
    spark, tmp_path
):
    noon = datetime(2025, 11, 1, 12)
    match_record = make_match_record("AAA", "BBB", "October 5", 7, 3)
    first, second, third, late = (
        update(i, noon, match_record) | {"received_at": noon + timedelta(days=3 * i)}
        for i in range(4)
    )
    for batch_id, rows in enumerate([[late, second], [third, third], [first, late]]):
        write_table(
            tmp_path / "match_updates.parquet" / f"{batch_id}.parquet",
            "match_updates",
            rows,
        )
        updates_df = stream_table(spark, str(tmp_path), "match_updates")
        monitor = stream_scrape_monitor(updates_df, f"{tmp_path}/live")
        hourly_df = monitor.finish()
    assert collect_tuples(hourly_df) == [(noon, 4, 3, 0, 4, 0)]
    assert not monitor.query.lastProgress.stateOperators


def test_stream_with_trigger_interval_stays_active_and_readable(
    spark, awkward_dir, tmp_path
):
    updates_df = stream_table(spark, awkward_dir, "match_updates")
    monitor = stream_scrape_monitor(updates_df, str(tmp_path), interval="1 second")
    try:
        monitor.query.processAllAvailable()
        assert monitor.query.isActive
        assert_matches_sql(monitor.read(), awkward_dir, "stream_scrape_monitor")
    finally:
        monitor.query.stop()
