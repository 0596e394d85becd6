"""Tests for the checkpoint directory, materialized tables and session configuration."""

from __future__ import annotations
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from formline.league.queries import elo_ratings
from formline.operators.sequences import MIN_CHUNK_ROWS_SETTING
from formline.session import build_session, run_concurrently, clone_session
from formline.sources import workspace

KEY_VALUE_SCHEMA = "k string, v int"


def test_cluster_requires_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"


def test_only_short_lived_tables_are_dropped_on_context_exit(spark):
    def materialize_and_get_path():
        return Path(
            urlparse(workspace.materialize(spark.range(1)).inputFiles()[0]).path
        )

    retained_path = materialize_and_get_path()
    with workspace.short_lived_tables(spark):
        temp_paths = [
            materialize_and_get_path(),
            *run_concurrently(spark, [materialize_and_get_path]),
        ]
        assert all(path.exists() for path in temp_paths)
    assert retained_path.exists() and not any(path.exists() for path in temp_paths)


def test_cleanup_drops_intermediates_and_result_can_be_dropped_later(spark):
    intermediates = []

    def build_result():
        intermediates.append(workspace.materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    result_df = workspace.materialize_with_cleanup(spark, build_result)
    intermediate_path, result_path = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (*intermediates, result_df)
    )
    assert result_df.count() == 2 and not intermediate_path.exists()
    workspace.drop_materialized(result_df)
    assert not result_path.exists()


def test_materialize_does_not_rewrite_materialized_table(spark):
    df = workspace.materialize(spark.range(3))
    assert workspace.materialize(df) is df
    assert workspace.materialize(df.filter("id > 0")).inputFiles() != df.inputFiles()


def test_clone_session_inherits_config_and_applies_overrides_only_to_clone(
    splitting_spark,
):
    cloned_session = clone_session(
        splitting_spark, {"spark.sql.adaptive.enabled": "false"}
    )
    assert cloned_session.conf.get(MIN_CHUNK_ROWS_SETTING) == "8"
    assert cloned_session.conf.get("spark.sql.adaptive.enabled") == "false"
    assert splitting_spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_elo_ratings_run_in_session_reused_with_different_startup_config(
    spark, awkward_dir
):
    reused_session = build_session(options={"spark.driver.memory": "7g"})
    assert not elo_ratings(reused_session, awkward_dir).isEmpty()
