"""Tests for writing accepted and quarantined rows in a single pass."""

from __future__ import annotations

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from formline.sources.tables import write_with_quarantine


def test_partitions_use_concurrent_writers_and_config_persists_after_write(
    spark, tmp_path
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **kwargs)

    df = spark.range(100).selectExpr(
        "id", "if(id % 10 = 0, 'tenth', NULL) AS complaint"
    )
    with patch.object(DataFrameWriter, "parquet", write_spy):
        result = write_with_quarantine(df, "complaint", str(tmp_path), "rows")
    assert (result.accepted.count(), result.quarantined.count()) == (90, 10)
    assert min(writer_limits) > 2 and int(spark.conf.get(conf_key)) == writer_limits[0]
