"""Tests for the input split size used when reading tables."""

from __future__ import annotations

import pytest

from formline.sources.tables import read_table
from tests.support.tables import write_data_dir


@pytest.mark.parametrize(("chosen", "expected"), [(None, "16m"), ("64m", "64m")])
def test_max_partition_bytes_defaults_to_16m_unless_configured(
    spark, tmp_path, chosen, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    if chosen:
        session.conf.set(conf_key, chosen)
    read_table(session, write_data_dir(tmp_path), "match_rows")
    assert session.conf.get(conf_key) == expected
