"""Tests for batch job outputs and overwrite behaviour."""

from __future__ import annotations

import csv
import math
from datetime import datetime

import pytest

from formline import cli
from formline.catalog import get_named_queries
from formline.features.matrix import write_training_matrix
from formline.features.queries import matchup_features
from formline.forecasts.table import export_forecasts
from formline.ingest.exports import load_match_files
from formline.ingest.history import load_source, read_history
from formline.quality.validation import validate_matches
from formline.schemas import FORECAST_COLUMNS, PREDICTOR_COLUMNS
from formline.settings import CUTOFF
from formline.sources.tables import read_table
from tests.support.awkward import FORECAST_RUN_TIMES
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    sql_records,
)
from tests.support.tables import make_match_record, match_rows, table


def to_csv_field(value):
    return "" if value is None else str(value)


def read_csv_records(csv_dir):
    """Read all CSV records in a directory, in file name order, without Spark."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_export_is_sorted_and_overwrites_only_its_run_partition(
    spark, awkward_dir, tmp_path
):
    forecasts_df = read_table(spark, awkward_dir, "forecast_rows")
    expected = sorted(
        sql_records(awkward_dir, "export_forecasts"), key=lambda row: row["position"]
    )
    export = export_forecasts(forecasts_df, str(tmp_path))
    counts = dict(collect_tuples(export.rows_per_run))
    run_dirs = sorted((tmp_path / "runs").glob("run=*"))
    for run_at, run_dir in zip(FORECAST_RUN_TIMES, run_dirs, strict=True):
        rows = [row for row in expected if row["run_at"] == run_at]
        expected_csv = [
            {name: to_csv_field(row[name]) for name in FORECAST_COLUMNS} for row in rows
        ]
        assert read_csv_records(run_dir) == expected_csv and counts[run_at] == len(rows)

    export_forecasts(
        forecasts_df.orderBy("run_at", "forecast_id").limit(2), str(tmp_path)
    )
    assert [len(read_csv_records(run_dir)) for run_dir in run_dirs] == [
        2,
        *map(counts.get, FORECAST_RUN_TIMES[1:]),
    ]


def test_validation_splits_rows_without_modifying_them(spark, awkward_dir, tmp_path):
    matches_df = read_table(spark, awkward_dir, "match_rows")
    validate_matches(matches_df.limit(5), datetime(2030, 1, 1), str(tmp_path))
    result = validate_matches(matches_df, CUTOFF, str(tmp_path))
    assert_same_rows(
        result.accepted.unionByName(result.quarantined.drop("rules")), matches_df
    )
    invalid_ids = {
        (row["row_id"],) for row in sql_records(awkward_dir, "validate_matches")
    }
    assert_same_rows(result.quarantined.select("row_id"), invalid_ids)


def test_load_quarantines_records_with_extra_fields_and_tolerates_malformed_quotes(
    spark, tmp_path
):
    # Both files are synthetic and deliberately malformed.
    bodies = ["team,week\nAAA,1\nAAA,2,surplus\nAAA", 'team,week\n"BBB,1\nB"B"B,2']
    files = [
        {"file_id": i, "file_path": str(i), "body": body}
        for i, body in enumerate(bodies)
    ]
    result = load_match_files(table(spark, "match_files", files), str(tmp_path))
    accepted_df = result.accepted.filter("file_id = 0").select(
        "record_idx", "team", "week"
    )
    assert_same_rows(accepted_df, [(0, "AAA", "1"), (2, "AAA", None)])
    quarantined_df = result.quarantined.filter("file_id = 0").select(
        "record_idx", "raw_record"
    )
    assert collect_tuples(quarantined_df) == [(1, "AAA,2,surplus")]


def test_reloading_source_overwrites_only_its_rows(spark, tmp_path):
    def load(source, *seasons):
        df = spark.createDataFrame([(season,) for season in seasons], "season string")
        load_source(df, source, str(tmp_path))

    load("files", "2019", "2020")
    load("pages", "2020.0", "soon")
    load("files", "2020")
    history_df = read_history(spark, str(tmp_path)).select(
        "source", "season_year", "season"
    )
    expected = [
        ("files", 2020, "2020"),
        ("pages", 2020, "2020.0"),
        ("pages", None, "soon"),
    ]
    assert_same_rows(history_df, expected)
    with pytest.raises(ValueError, match="source name"):
        load("../elsewhere", "2020")


def test_training_matrix_is_partitioned_by_split_and_saves_predictor_names(
    spark, league_dir, tmp_path
):
    write_training_matrix(matchup_features(spark, league_dir), CUTOFF, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/predictors"), enumerate(PREDICTOR_COLUMNS)
    )
    assert {path.name for path in tmp_path.glob("matrix/split=*")} == {
        "split=train",
        "split=test",
    }


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in get_named_queries())
    cli.main(
        ["query", "game_keys", "--data", sample_dir, "--output", f"{tmp_path}/keys"]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/keys"), sample_dir, "game_keys")
