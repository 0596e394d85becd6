"""Tests for writing and reading WARC archives."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException

from formline.llm import queries
from formline.llm.warc import read_records, write_archive
from formline.llm.warc_records import format_record, parse_record
from tests.llm.support import LONG_TEXT, row_counts, sql_row_counts, random_text

DATE = datetime(2025, 1, 2, 3, 4, 5)
# Synthetic pages; the URL and body of page 8 mimic WARC syntax.
PAGES = [
    (1, "https://a.test/1", "é" * 500),
    (2, None, "é" * 500),
    (3, "https://a.test/3", "é" * 500),
    (4, "https://a.test/4", "x" * 999),
    (5, "https://a.test/5", "x" * 999),
    (6, "https://a.test/6", None),
    (7, "", ""),
    (8, "https://a.test/ü x\r\nWARC-Type: request", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (9, "https://a.test/9", LONG_TEXT),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.selectExpr("*", "1 AS payload", "2 AS key", "3 AS original")


def test_round_trip_matches_sql_definition(spark, sample_dir, tmp_path):
    pages(spark, PAGES).toPandas().to_parquet(tmp_path / "pages.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        result_df = queries.warc_round_trip(spark, data_dir)
        assert row_counts(result_df) == sql_row_counts(
            "warc_round_trip", data_dir, "pages"
        )


def test_bundles_are_standard_zstd_with_independently_readable_frames(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    rows = [
        (page_id, f"https://a.test/{page_id}", random_text(page_id, 200))
        for page_id in range(60)
    ]
    size_options = {"frame_bytes": 4000, "bundle_bytes": 9000}
    index_df = write_archive(pages(spark, rows), str(archive_dir), DATE, **size_options)
    bundle_paths = sorted(archive_dir.glob("bundles/*"))
    decompress = zstandard.ZstdDecompressor().stream_reader
    content = b"".join(
        decompress(path.read_bytes(), read_across_frames=True).read()
        for path in bundle_paths
    )
    assert (
        len(bundle_paths) > 2
        and content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 60
    )

    entry = index_df.where("frame > 0 AND offset > 0").first()
    # Deliberately corrupt the bundle's first frame.
    bundle_path = archive_dir / "bundles" / entry.bundle
    bundle_path.write_bytes(bytes(100) + bundle_path.read_bytes()[100:])
    (record,) = read_records(
        index_df.where(index_df.record_id == entry.record_id), str(archive_dir)
    ).collect()
    assert (record.page_id, record.url, record.payload.decode()) == rows[entry.page_id]
    assert record.captured_at == "2025-01-02T03:04:05Z"


def test_deduplicates_rows_and_writes_null_id_duplicate_as_revisit(spark, tmp_path):
    rows = [PAGES[0], PAGES[0], (None, None, PAGES[0][2]), (None, None, None)]
    records_df = read_records(
        write_archive(pages(spark, rows), str(tmp_path), DATE), str(tmp_path)
    )
    expected = [(1, "response"), (None, "revisit"), (None, "response")]
    assert row_counts(records_df, "page_id", "record_type") == Counter(expected)


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    index_df = write_archive(pages(spark, []), str(tmp_path), DATE)
    assert read_records(index_df, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archive(pages(spark, []), str(tmp_path), DATE)


def test_parse_record_rejects_modified_or_truncated_record():
    page = {
        "record_id": "<urn:x>",
        "page_id": 1,
        "url": None,
        "payload": b"body",
        "original": None,
    }
    record = format_record(page, "2025-01-02T03:04:05Z")
    for corrupted in (record.replace(b"body", b"bodx"), record[:-1]):
        with pytest.raises(ValueError):
            parse_record(corrupted)
