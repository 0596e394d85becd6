"""Builders for small input tables. All teams, sites and results are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from formline.schemas import STAT_COLUMNS, TABLE_SCHEMAS

Record = dict[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(name: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    columns = [
        field.replace("`", "").split() for field in TABLE_SCHEMAS[name].split(", ")
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(records), schema)


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Return the result of `build_arrow_table` as a DataFrame."""
    return spark.createDataFrame(build_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_table(path: Path, name: str, records: Iterable[Mapping[str, Any]]) -> None:
    """Write the result of `build_arrow_table` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(name, records), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables with default row IDs starting at 1; omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        key_column = schema.split()[0]
        rows = [
            {key_column: i} | row for i, row in enumerate(tables.get(name, ()), start=1)
        ]
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[Record]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_match_record(
    team: str,
    opponent: str | None,
    date: str | None,
    score: Any = None,
    score_against: Any = None,
    **overrides: Any,
) -> Record:
    """Build a 2025 schedule record. If a score is given, the other statistics default to 1."""
    stats = dict.fromkeys(STAT_COLUMNS, None if score is None else "1")
    scores = {"team_score": score, "opponent_score": score_against}
    score_strings = {
        name: None if value is None else str(value) for name, value in scores.items()
    }
    game = {
        "team": team,
        "opponent": opponent,
        "date": date,
        "time": "1:00PM ET",
        "season": "2025",
    }
    return stats | score_strings | game | overrides


def match_rows(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Build a match DataFrame with default row IDs starting at 1."""
    rows = [{"row_id": i} | record for i, record in enumerate(records, start=1)]
    return table(spark, "match_rows", rows)


def update(update_id: int, scraped_at: datetime, record: Record) -> Record:
    """Build an update for a re-scraped record, with `received_at` defaulting to `scraped_at`."""
    return {
        "update_id": update_id,
        "scraped_at": scraped_at,
        "received_at": scraped_at,
    } | record


def team_names(spark: SparkSession, **names: str) -> DataFrame:
    """Build a team name lookup table from code=name keyword arguments."""
    return table(
        spark, "team_names", [{"code": code, "name": names[code]} for code in names]
    )
