"""Ingestion of archived CSV exports of the match table, whose schemas vary by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import elements
from formline.functions.csv_text import split_csv_fields, split_csv_records
from formline.functions.headers import column_positions, match_column_name, pick_cells
from formline.functions.numbers import inferred_type
from formline.functions.text import null_if_missing
from formline.operators.frames import with_column_once
from formline.operators.keyed import lookup
from formline.schemas import MATCH_COLUMNS
from formline.sources.tables import QuarantineSplit, write_with_quarantine


def load_match_files(files: DataFrame, base_dir: str) -> QuarantineSplit:
    """Map each file to the match columns by header and write strings to `<base_dir>/records`.

    Records with more fields than their header cannot be aligned, and are quarantined with their
    original text in `raw_record`.
    """
    column_names = F.transform("header", lambda name: match_column_name(name))
    layouts = with_column_once(_get_latest_files(files), "names", column_names)
    records = _records(
        layouts.withColumn("positions", column_positions("names", MATCH_COLUMNS))
    )
    aligned = records.withColumn("cells", pick_cells("fields", "positions"))
    rows = aligned.filter(F.isnotnull("raw_record")).select(
        "file_id",
        "record_idx",
        *elements("cells", MATCH_COLUMNS),
        F.when(~F.col("fits"), F.col("raw_record")).alias("raw_record"),
    )
    return write_with_quarantine(rows, "raw_record", base_dir, "records")


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, and count its present and missing values."""
    records = _records(_get_latest_files(files))
    # A file with no valid records still yields one row per header position, with zero counts.
    fields = F.when(F.col("fits"), F.col("fields")).otherwise(F.array())
    cells = records.select(
        "file_id",
        "fits",
        F.posexplode(F.arrays_zip("header", fields.alias("field"))).alias(
            "position", "cell"
        ),
    )
    value = null_if_missing("cell.field")
    missing_count = F.count_if("fits") - F.count(value)
    return cells.groupBy(
        "file_id", "position", F.col("cell.header").alias("header_name")
    ).agg(
        F.count(value).alias("present"),
        missing_count.alias("missing"),
        inferred_type(value, missing_count).alias("inferred_type"),
    )


def _get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest upload of each path, split into its `header` and data `records`."""
    latest_uploads = files.groupBy("file_path").agg(F.max("file_id").alias("file_id"))
    latest_files = lookup(files, latest_uploads.select("file_id"), ["file_id"], "semi")
    with_lines = with_column_once(latest_files, "lines", split_csv_records("body"))
    return with_lines.filter(F.array_size("lines") > 0).select(
        "file_id",
        split_csv_fields(F.get("lines", 0)).alias("header"),
        F.slice("lines", 2, F.array_size("lines")).alias("records"),
    )


def _records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with its parsed `fields` and a `fits` flag.

    `fits` is true if the record has no more fields than the header. A header-only file yields one
    row in which both columns are null.
    """
    records = files.select(
        "*", F.posexplode_outer("records").alias("record_idx", "raw_record")
    )
    parsed = with_column_once(
        records.drop("records"), "fields", split_csv_fields("raw_record")
    )
    return parsed.withColumn("fits", F.array_size("fields") <= F.array_size("header"))
