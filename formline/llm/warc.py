"""Read and write web archives as seekable Zstandard bundles with a record index.

An archive is a directory containing `bundles/*.warc.zst` and the Parquet table `index`, which maps
each record id to its bundle, frame and offset in the decompressed frame. Fetching one record
therefore reads only one frame. Bundles are visible only once the index references them, and Spark
commits the index last, so executor loss or a task retry leaves the archive consistent.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formline.llm.joins import salted_join
from formline.llm.seekable import SeekableReader, SeekableWriter
from formline.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    record_id,
)
from formline.sources.workspace import resolve_hadoop_path, materialize

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_ROWS_PER_SLICE = 256


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 256 << 20,
) -> DataFrame:
    """Write a record for each page into a new archive, and return the archive's index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among identical payloads
    of at least `min_revisit_bytes`, the page with the largest id becomes the response record and
    the others become revisit records. Null ids sort lowest, and a missing URL is written as
    `about:blank`. Rows with the same id, URL and HTML are deduplicated into one record.

    Args:
        pages: Rows with `page_id`, `url` and `html`.
        archive_dir: Output directory accessible to all executors. Must not contain an archive.
        captured_at: Timestamp for all records; treated as UTC if naive.
        min_revisit_bytes: Minimum payload size for deduplication through revisit records.
        frame_bytes: Uncompressed size at which a frame is closed.
        bundle_bytes: Compressed size at which a bundle is closed.
    """
    spark = pages.sparkSession
    captured_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    warc_date = captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    bundles_uri = _resolve_bundle_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            entries = _write_bundle(
                chain([first_row], rows),
                bundles_uri,
                warc_date,
                frame_bytes,
                bundle_bytes,
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    records = _with_revisit_originals(pages, min_revisit_bytes)
    records.mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's index of record locations, with the columns of `INDEX_SCHEMA`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(entries: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for the given index entries, loading only the frames that contain them.

    A revisit has a null `payload`; its `refers_to` is the `record_id` of the original response.
    """
    bundles_uri = _resolve_bundle_uri(entries.sparkSession, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(bundles_uri)
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with fs.open_input_file(f"{root}/{bundle}") as source:
                reader = SeekableReader(source)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    spans = map(itemgetter("offset", "length"), frame_entries)
                    records = [
                        parse_record(frame[offset : offset + length])
                        for offset, length in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    location_columns = ["bundle", "frame", "offset", "length"]
    sorted_entries = entries.select(location_columns).sortWithinPartitions(
        location_columns
    )
    return sorted_entries.mapInArrow(read_frames, RECORD_SCHEMA)


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return distinct captures with their `key`, `payload` and, for revisits, `original`."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    captures = pages.select(F.col("page_id").cast("long"), "url", payload)
    # Compare payloads by SHA-256, since the WARC SHA-1 digest is vulnerable to collision attacks.
    captures = captures.withColumn("content", F.sha2("payload", 256))
    captures = captures.withColumn(
        "key", F.to_json(F.struct("page_id", "url", "content"))
    )

    candidates = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    content_groups = candidates.groupBy("content").agg(
        F.max(F.struct("page_id", "key", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = salted_join(
        candidates, content_groups.where("copies > 1"), "content", "key"
    )
    revisits = (
        duplicates.where("key != original.key").select("key", "original").distinct()
    )
    unique_captures = captures.drop("content").dropDuplicates(["key"])
    return unique_captures.join(materialize(revisits), "key", "left")


def _resolve_bundle_uri(spark: SparkSession, archive_dir: str) -> str:
    """Return the bundles directory as a fully qualified URI, valid in every process."""
    fs, path = resolve_hadoop_path(spark, f"{archive_dir}/bundles")
    return fs.makeQualified(path).toUri().toASCIIString()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _write_bundle(
    pages: Iterator[dict[str, Any]],
    bundles_uri: str,
    warc_date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> list[dict[str, Any]]:
    """Write pages until the bundle is full, and return their index entries.

    The finished bundle is renamed to a hash of its record ids, so a retried task overwrites it.
    """
    fs, root = FileSystem.from_uri(bundles_uri)
    fs.create_dir(root)
    temp_path = f"{root}/{uuid.uuid4().hex}.open"
    ids_hash = hashlib.sha1()
    entries = []
    with fs.open_output_stream(temp_path) as sink:
        writer = SeekableWriter(sink, frame_bytes)
        for page in pages:
            ids = {"record_id": record_id(page["key"]), "page_id": page["page_id"]}
            record = format_record(page | ids, warc_date)
            frame, offset = writer.add(record)
            entries.append(
                ids | {"frame": frame, "offset": offset, "length": len(record)}
            )
            ids_hash.update(ids["record_id"].encode())
            if writer.bytes_written >= bundle_bytes:
                break
        writer.finish()
    bundle = f"{ids_hash.hexdigest()}.warc.zst"
    fs.move(temp_path, f"{root}/{bundle}")
    return [entry | {"bundle": bundle} for entry in entries]
