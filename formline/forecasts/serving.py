"""Serving table holding the latest forecast for each team and game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.forecasts.table import FIXTURE_KEYS, normalize_forecasts
from formline.functions.dates import timestamp_ntz_literal
from formline.operators.keyed import dedup_keep_last
from formline.schemas import PREDICTION_COLUMNS, fields
from formline.sources.keyed_table import KeyedTable

_SCHEMA = (
    "team string, opponent string, game_date date, forecast_id bigint, run_at timestamp_ntz, "
    "first_run_at timestamp_ntz, season int, week int, kickoff_at timestamp_ntz, "
    f"{fields(PREDICTION_COLUMNS, 'double')}"
)


def get_serving_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the serving table stored under `base_dir`."""
    return KeyedTable(
        spark,
        f"{base_dir}/latest_forecasts",
        _SCHEMA,
        FIXTURE_KEYS,
        sort_by="game_date",
    )


def publish_run(run_forecasts: DataFrame, table: KeyedTable) -> None:
    """Upsert a run's forecasts. Games missing from the run or with a newer forecast keep theirs."""
    updates = normalize_forecasts(run_forecasts).withColumn(
        "first_run_at", F.col("run_at")
    )
    table.merge(updates.select(*table.columns), _get_latest_forecasts)


def publish_latest_forecasts(forecasts: DataFrame, base_dir: str) -> DataFrame:
    """Publish each run in order and return the serving table. This operation is idempotent."""
    table = get_serving_table(forecasts.sparkSession, base_dir)
    for (run_at,) in forecasts.select("run_at").distinct().orderBy("run_at").collect():
        publish_run(
            forecasts.filter(F.col("run_at") == timestamp_ntz_literal(run_at)), table
        )
    return table.read()


def _get_latest_forecasts(rows: DataFrame) -> DataFrame:
    first_run_agg = {"first_run_at": F.min("first_run_at")}
    return dedup_keep_last(rows, FIXTURE_KEYS, ["run_at", "forecast_id"], first_run_agg)
