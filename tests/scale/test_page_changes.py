"""Tests for detecting changes between page fetches without broadcasting them."""

from __future__ import annotations

from formline.ingest.refetches import page_changes
from tests.support.compare import assert_same_rows
from tests.support.league import site_pages
from tests.support.plans import executed_plan_nodes
from tests.support.tables import make_match_record, table


def test_schedule_entries_are_not_broadcast_even_for_small_inputs(spark):
    # Two crawls of the same synthetic page.
    fetches = [
        page | {"page_id": 10 * score + page["page_id"]}
        for score in (3, 7)
        for page in site_pages([make_match_record("AAA", "BBB", "October 5", score, 0)])
    ]
    changes_df = page_changes(table(spark, "site_pages", fetches))
    assert "BroadcastExchange" not in [
        node.nodeName() for node in executed_plan_nodes(changes_df)
    ]
    assert_same_rows(changes_df.select("change", "team_score"), [("changed", "7")])
