"""Each team's current form, updated incrementally from the feed of re-scraped entries.

A retracted result brings an older game back into the form window, so keeping only the latest games
in state would not be enough. Instead, every team season has a small summary. Each micro-batch
rebuilds the summaries of the affected seasons, and a team's form is computed from its summaries, so
the entries of unaffected seasons are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.features.form import FORM_WINDOW_GAMES
from formline.functions.games import is_played
from formline.matches.cleaning import with_kickoff
from formline.operators.frames import coerce_numeric, union_tables
from formline.operators.ranking import top_n_per_group
from formline.schemas import STAT_COLUMNS, fields
from formline.sources.keyed_table import KeyedTable
from formline.sources.workspace import materialize
from formline.streaming.runner import LiveTable, start_batches
from formline.updates.entries import ENTRY_ORDER, MatchStore

_TEAM_SEASON_KEY = ("team", "season")
_FORM_COLUMNS = {name: f"{name}_form" for name in STAT_COLUMNS}
_FORM_SCHEMA = f"team string, games bigint, last_kickoff_at timestamp_ntz, {fields(_FORM_COLUMNS.values(), 'double')}"
# A season summary is one aggregate row (`games`, `sums`, `counts`) plus one row per recent game.
_SEASON_SUMMARY_SCHEMA = (
    "team string, season string, games bigint, sums array<double>, counts array<bigint>, "
    "kickoff_at timestamp_ntz, row_id bigint, update_id bigint, box_score array<double>"
)


def stream_team_form(
    matches: DataFrame, updates: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each team's mean statistics over its last three played games.

    A statistic that is null in all of those games falls back to the mean over all played games.
    Each micro-batch upserts the form of the affected teams.
    """
    spark = matches.sparkSession
    store = MatchStore(spark, folder)
    summary_table = KeyedTable(
        spark,
        f"{folder}/digests",
        _SEASON_SUMMARY_SCHEMA,
        _TEAM_SEASON_KEY,
        bucket_by="team",
    )
    form_table = KeyedTable(spark, f"{folder}/form", _FORM_SCHEMA, ["team"])
    store.start_from(matches)
    if not summary_table.exists():
        summary_table.upsert(_summarise_team_seasons(store.read()))
    if not form_table.exists():
        form_table.upsert(_form(summary_table.read()))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        store.merge(batch_df, batch_label)
        seasons = batch_df.select(*_TEAM_SEASON_KEY).distinct()
        teams = batch_df.select("team").distinct()
        summary_table.upsert(
            _summarise_team_seasons(store.table.rows_for(seasons, _TEAM_SEASON_KEY)),
            batch_label,
            remove=seasons,
        )
        form_table.upsert(
            _form(summary_table.rows_for(teams, ["team"])), batch_label, remove=teams
        )

    return LiveTable(
        start_batches(updates, folder, process_batch, interval), form_table.read
    )


def _get_latest_games(games: DataFrame, *keys: str) -> DataFrame:
    return top_n_per_group(
        games, keys, list(map(F.desc_nulls_first, ENTRY_ORDER)), FORM_WINDOW_GAMES
    )


def _summarise_team_seasons(entries: DataFrame) -> DataFrame:
    dated_df = with_kickoff(entries).dropna(subset="kickoff_at")
    played_df = coerce_numeric(dated_df, STAT_COLUMNS).filter(is_played())
    games = materialize(
        played_df.select(*_TEAM_SEASON_KEY, *ENTRY_ORDER, *STAT_COLUMNS)
    )
    totals = games.groupBy(*_TEAM_SEASON_KEY).agg(
        F.count("*").alias("games"),
        F.array(*map(F.sum, STAT_COLUMNS)).alias("sums"),
        F.array(*map(F.count, STAT_COLUMNS)).alias("counts"),
    )
    latest_games = _get_latest_games(games, *_TEAM_SEASON_KEY).withColumn(
        "box_score", F.array(*STAT_COLUMNS)
    )
    return union_tables([totals, latest_games])


def _form(summaries: DataFrame) -> DataFrame:
    def mean_with_fallback(index: int) -> Column:
        overall_mean = F.try_divide(
            F.sum(F.col("sums")[index]), F.sum(F.col("counts")[index])
        )
        return F.coalesce(F.avg(F.col("box_score")[index]), overall_mean)

    latest_games = _get_latest_games(summaries.filter(F.isnull("games")), "team")
    combined_df = union_tables([summaries.dropna(subset="games"), latest_games])
    return combined_df.groupBy("team").agg(
        F.sum("games").alias("games"),
        F.max("kickoff_at").alias("last_kickoff_at"),
        *[
            mean_with_fallback(index).alias(name)
            for index, name in enumerate(_FORM_COLUMNS.values())
        ],
    )
