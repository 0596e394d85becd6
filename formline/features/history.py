"""Head-to-head history and point-in-time features for forecast runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formline.features.form import FORM_WINDOW_GAMES
from formline.functions.dates import ceil_to_midnight, to_local_midnight
from formline.functions.games import is_played, margin
from formline.matches.cleaning import GAME_ORDER, deduplicate_team_games, played_games
from formline.matches.teams import with_team_keys
from formline.operators.frames import all_not_null, union_tables
from formline.operators.keyed import dedup_keep_last, lookup
from formline.operators.sequences import scan_in_order
from formline.schemas import SCORE_COLUMNS, STAT_COLUMNS, of_opponent
from formline.sources.workspace import materialize

_AS_OF_FORM_COLUMNS = ("known_games", "last_kickoff_at", "points_for", "points_against")


def head_to_head_form(
    clean_df: DataFrame, window_size: int = FORM_WINDOW_GAMES
) -> DataFrame:
    """Summarize the team's prior played games against the same opponent, per deduplicated row.

    A team-opponent pair has at most one row per date after deduplication, so window partition
    size is bounded by the number of dates.
    """
    matchup_window = Window.partitionBy("team_key", "opponent_key").orderBy(
        "kickoff_at"
    )
    prior_window = matchup_window.rowsBetween(Window.unboundedPreceding, -1)
    deduped_df = deduplicate_team_games(clean_df, SCORE_COLUMNS).withColumn(
        "margin", margin()
    )
    # Only the SQL form of lag supports IGNORE NULLS, which is needed to skip unplayed games.
    recent_margins = F.array_compact(
        F.array(*[_lag_margin(offset) for offset in range(1, window_size + 1)]),
    )
    history_df = deduped_df.select(
        "row_id",
        "team_key",
        "opponent_key",
        "kickoff_at",
        F.count("margin").over(prior_window).alias("meetings"),
        F.count_if(F.col("margin") > 0).over(prior_window).alias("wins"),
        F.avg("margin").over(prior_window).alias("mean_margin"),
        recent_margins.alias("recent_margin"),
        F.max(F.when(is_played(), F.col("kickoff_at")))
        .over(prior_window)
        .alias("last_met_at"),
    )
    margin_sum = F.aggregate("recent_margin", F.lit(0.0), lambda acc, x: acc + x)
    return history_df.withColumn(
        "recent_margin", F.try_divide(margin_sum, F.size("recent_margin"))
    )


def _lag_margin(offset: int) -> Column:
    return F.expr(
        f"lag(margin, {offset}) IGNORE NULLS "
        "OVER (PARTITION BY team_key, opponent_key ORDER BY kickoff_at)"
    )


def features_as_of(
    forecasts: DataFrame, clean_df: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return both teams' scoring form for each forecast, as of its run's cutoff."""
    keyed_df = with_team_keys(forecasts, teams).select(
        "forecast_id",
        to_local_midnight("run_at").alias("cutoff"),
        "team_key",
        "opponent_key",
    )
    exploded_key = F.explode(F.array("team_key", "opponent_key")).alias("team_key")
    team_cutoffs_df = keyed_df.select(exploded_key, "cutoff").dropna().distinct()
    team_form_df = materialize(
        _join_form_as_of(team_cutoffs_df, _build_daily_form(clean_df))
    )
    opponent_form_df = team_form_df.toDF(
        "opponent_key", "cutoff", *map(of_opponent, _AS_OF_FORM_COLUMNS)
    )
    joined_df = lookup(keyed_df, team_form_df, ["team_key", "cutoff"])
    joined_df = lookup(joined_df, opponent_form_df, ["opponent_key", "cutoff"])
    return joined_df.drop("team_key", "opponent_key").fillna(
        0, ["known_games", "known_games_opp"]
    )


def _build_daily_form(clean_df: DataFrame) -> DataFrame:
    """Snapshot each team's `form` at the midnight `cutoff` following each of its played games."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - FORM_WINDOW_GAMES, 0)
        return {
            "points_for": F.avg("team_score").over(trailing_window),
            "points_against": F.avg("opponent_score").over(trailing_window),
        }

    post_game_df = scan_in_order(
        played_games(clean_df).select("team_key", *GAME_ORDER, *SCORE_COLUMNS),
        ["team_key"],
        GAME_ORDER,
        totals={"earlier_games": F.count("*")},
        recent=build_window_columns,
        reach=FORM_WINDOW_GAMES - 1,
    )
    form_struct = F.struct(
        (F.col("earlier_games") + 1).alias("known_games"),
        F.col("kickoff_at").alias("last_kickoff_at"),
        "points_for",
        "points_against",
    )
    snapshots_df = post_game_df.select(
        "team_key",
        ceil_to_midnight("kickoff_at").alias("cutoff"),
        form_struct.alias("form"),
    )
    return dedup_keep_last(snapshots_df, ["team_key", "cutoff"], ["form.known_games"])


def _join_form_as_of(team_cutoffs_df: DataFrame, daily_form_df: DataFrame) -> DataFrame:
    """As-of join each (team, cutoff) pair to the latest form snapshot at or before the cutoff.

    Both sides have at most one row per team and day, so window partition size is bounded by the
    number of days.
    """
    timeline_df = union_tables([daily_form_df, team_cutoffs_df]).withColumn(
        "is_question", F.isnull("form")
    )
    running_window = Window.partitionBy("team_key").orderBy("cutoff", "is_question")
    forward_filled_df = timeline_df.withColumn(
        "form", F.last("form", ignorenulls=True).over(running_window)
    )
    return forward_filled_df.filter("is_question").select(
        "team_key", "cutoff", "form.*"
    )


def run_cutoffs(forecasts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each forecast run's cutoff and the number of match rows in each resulting split.

    Rows are counted once per day, and a single running sum over the days covers all runs. The
    number of distinct days is small, so the window needs no partitioning.
    """
    runs_df = forecasts.groupBy("run_at").agg(
        F.count("*").alias("forecasts"), F.max("week").alias("max_week")
    )
    runs_df = runs_df.withColumn("cutoff", to_local_midnight("run_at"))
    match_days_df = parsed.select(
        ceil_to_midnight("kickoff_at").alias("cutoff"),
        all_not_null(STAT_COLUMNS).alias("labelled"),
    )
    is_dated = F.isnotnull("cutoff")
    is_labelled = F.col("labelled")
    daily_counts_df = (
        union_tables([match_days_df, runs_df.select("cutoff")])
        .groupBy("cutoff")
        .agg(
            F.count_if(is_dated & is_labelled).alias("complete"),
            F.count_if(is_dated & ~is_labelled).alias("incomplete"),
            F.count_if(~is_dated).alias("undated"),
        )
    )
    running_window = Window.orderBy("cutoff")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dated_count = F.sum(F.col("complete") + F.col("incomplete"))
    split_counts_df = daily_counts_df.select(
        "cutoff",
        F.sum("complete").over(running_window).alias("train_rows"),
        F.sum("incomplete").over(running_window).alias("unlabelled_rows"),
        (dated_count.over(full_window) - dated_count.over(running_window)).alias(
            "test_rows"
        ),
        F.sum("undated").over(full_window).alias("undated_rows"),
    )
    return runs_df.join(split_counts_df, "cutoff").select(
        "run_at", *split_counts_df.columns, "forecasts", "max_week"
    )
