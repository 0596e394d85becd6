"""A live weekly scoreboard of each forecast run's accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.forecasts.table import FIXTURE_KEYS, normalize_forecasts
from formline.functions.dates import to_calendar_date
from formline.functions.games import margin
from formline.matches.cleaning import parse_matches
from formline.operators.frames import union_tables
from formline.operators.keyed import dedup_keep_last, lookup
from formline.sources.keyed_table import KeyedTable
from formline.sources.workspace import materialize
from formline.streaming.runner import LiveTable, start_batches
from formline.updates.entries import SCRAPE_ORDER

_RUN_WEEK_KEY = ("run_at", "week")
_COUNT_COLUMNS = ("known_rows", "correct_rows")
_SCOREBOARD_SCHEMA = (
    "run_at timestamp_ntz, week int, known_rows bigint, correct_rows bigint"
)
# `won` is null while the fixture's latest scrape has no result.
_RESULT_SCHEMA = (
    "team string, opponent string, game_date date, scraped_at timestamp_ntz, update_id bigint, "
    "won boolean"
)


def stream_forecast_accuracy(
    updates: DataFrame, forecasts: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Evaluate static forecasts against a stream of results, per run and week.

    A newer scrape of a fixture retracts its previous contribution to the counts and adds the new
    one, so corrected results are re-evaluated and withdrawn results are removed.
    """
    spark = forecasts.sparkSession
    results_table = KeyedTable(
        spark, f"{folder}/results", _RESULT_SCHEMA, FIXTURE_KEYS, sort_by="game_date"
    )
    scoreboard_table = KeyedTable(
        spark, f"{folder}/scoreboard", _SCOREBOARD_SCHEMA, _RUN_WEEK_KEY
    )
    predictions = normalize_forecasts(forecasts).select(
        *FIXTURE_KEYS, *_RUN_WEEK_KEY, "pred_win"
    )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        existing = results_table.rows_for(batch).withColumn("won_before", F.col("won"))
        previous_result_agg = {"won_before": F.max("won_before")}
        latest = dedup_keep_last(
            union_tables([existing, batch]),
            FIXTURE_KEYS,
            SCRAPE_ORDER,
            previous_result_agg,
        )
        latest = materialize(latest)
        # Update the scoreboard first: once the results are upserted, a replay would yield no deltas.
        scoreboard_table.merge(
            materialize(_compute_count_deltas(predictions, latest)),
            _sum_counts,
            batch_label,
        )
        results_table.upsert(latest, batch_label)

    def read_scoreboard() -> DataFrame:
        evaluated = scoreboard_table.read().filter(F.col("known_rows") > 0)
        return evaluated.withColumn(
            "accuracy", F.col("correct_rows") / F.col("known_rows")
        )

    scrapes = parse_matches(updates).withColumns(
        {"game_date": to_calendar_date("kickoff_at"), "won": margin() > 0}
    )
    scrapes = scrapes.select(*results_table.columns).dropna(subset=FIXTURE_KEYS)
    return LiveTable(
        start_batches(scrapes, folder, process_batch, interval), read_scoreboard
    )


def _compute_count_deltas(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the count deltas per run and week when results change from `won_before` to `won`."""
    won = F.col("won")
    won_before = F.col("won_before")
    predicted_win = F.col("pred_win") == 1
    return (
        lookup(
            predictions,
            results.filter(~won.eqNullSafe(won_before)),
            FIXTURE_KEYS,
            "inner",
        )
        .groupBy(*_RUN_WEEK_KEY)
        .agg(
            (F.count(won) - F.count(won_before)).alias("known_rows"),
            (
                F.count_if(won == predicted_win)
                - F.count_if(won_before == predicted_win)
            ).alias("correct_rows"),
        )
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_RUN_WEEK_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
