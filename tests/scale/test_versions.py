"""Tests for building version history when few rows of a large table are updated."""

from __future__ import annotations

from unittest.mock import patch

from formline.settings import CUTOFF
from formline.updates import versions
from tests.support.compare import assert_same_rows
from tests.support.plans import count_shuffled_rows, without_broadcasts
from tests.support.tables import make_match_record, match_rows, table, update


def test_rows_without_updates_are_not_shuffled(spark):
    session = without_broadcasts(spark)
    records = [make_match_record(f"T{i}", None, "October 5") for i in range(1000)]
    updates_df = table(
        session, "match_updates", [update(1, CUTOFF, records[5] | {"team_score": "7"})]
    )
    with patch.object(versions, "materialize", wraps=versions.materialize) as spy:
        history_df = versions.build_match_versions(
            match_rows(session, records), updates_df
        )
    assert count_shuffled_rows(spy.call_args.args[0]) < 100
    assert_same_rows(history_df.select("version", "team_score"), [(1, None), (2, "7")])
