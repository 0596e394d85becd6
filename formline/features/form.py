"""Pre-game form and rest features for each team and its opponent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formline.functions.dates import elapsed_days
from formline.functions.numbers import HEADROOM, clip
from formline.matches.cleaning import GAME_ORDER, TEAM_GAME_KEY
from formline.operators.frames import coalesce_columns, union_tables
from formline.operators.keyed import (
    dedup_keep_last,
    with_uniqueness_check,
    lookup,
    nulls_last_sort_keys,
)
from formline.operators.repeats import may_exceed_key_count
from formline.operators.sequences import fits_one_task, scan_in_order
from formline.schemas import of_opponent, rolling
from formline.sources.workspace import materialize

FORM_WINDOW_GAMES = 3
# Rest days are clamped to the range from a short week to a long bye.
MIN_REST_DAYS, MAX_REST_DAYS = 3, 21
# Sentinel window size that covers all of a team's preceding rows.
EXPANDING_WINDOW = 0


def trailing_mean_name(statistic: str, window_size: int) -> str:
    """Return the `with_trailing_means` output column name for a statistic and window size."""
    return f"{statistic}_mean_{window_size}"


def with_trailing_means(
    clean_df: DataFrame,
    statistics: Sequence[str],
    window_sizes: Sequence[int] = (FORM_WINDOW_GAMES,),
    order_by: Sequence[str] = GAME_ORDER,
    keys: Sequence[str] = ("team_key",),
) -> DataFrame:
    """Add `prev_game_at` and each statistic's means over the team's preceding rows, in one pass.

    Means are computed for every window size and for `EXPANDING_WINDOW`, and are named by
    `trailing_mean_name`. Windows are row-based and include unplayed games; means ignore nulls.
    `order_by` must start with the kickoff column. Additional `keys`, such as season or venue,
    partition the history further.
    """
    scaled_values = {name: F.col(name) / HEADROOM for name in statistics}

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {"prev_game_at": F.lag(order_by[0]).over(window)}
        for size in window_sizes:
            trailing_window = window.rowsBetween(-size, -1)
            for name, value in scaled_values.items():
                columns[trailing_mean_name(name, size)] = (
                    F.avg(value).over(trailing_window) * HEADROOM
                )
        return columns

    running_totals = {
        f"_sum_{name}": F.sum(value) for name, value in scaled_values.items()
    }
    running_totals |= {f"_count_{name}": F.count(name) for name in statistics}
    scanned_df = scan_in_order(
        clean_df,
        keys,
        order_by,
        totals=running_totals,
        recent=build_window_columns,
        reach=max(window_sizes),
    )
    expanding_means = {
        trailing_mean_name(name, EXPANDING_WINDOW): F.try_divide(
            f"_sum_{name}", f"_count_{name}"
        )
        * HEADROOM
        for name in statistics
    }
    return scanned_df.withColumns(expanding_means).drop(*running_totals)


def with_form_and_rest(
    clean_df: DataFrame,
    statistics: Sequence[str],
    order_by: Sequence[str] = GAME_ORDER,
    window_size: int = FORM_WINDOW_GAMES,
) -> DataFrame:
    """Add `prev_game_at`, `rest_days` and each statistic's `rolling` form.

    Form is the mean over the previous `window_size` rows, falling back to the expanding mean. It
    is null for a team with no prior values until `with_league_fallback` fills it.
    """
    mean_columns = {
        rolling(name): (
            trailing_mean_name(name, window_size),
            trailing_mean_name(name, EXPANDING_WINDOW),
        )
        for name in statistics
    }
    rest_days = clip(
        elapsed_days("prev_game_at", "kickoff_at"), MIN_REST_DAYS, MAX_REST_DAYS
    )
    history_df = with_trailing_means(
        clean_df, statistics, [window_size], order_by
    ).withColumn("rest_days", rest_days)
    return coalesce_columns(history_df, mean_columns).drop(
        *[name for pair in mean_columns.values() for name in pair]
    )


def with_opponent_columns(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str] = GAME_ORDER
) -> DataFrame:
    """Add the opponent's value of each column for the same game, and `has_opponent_row`.

    If the opponent has several rows, the last by `order_by` is used, so the row count is
    preserved. `df` is materialized because it is read repeatedly. Ordinary two-row games are
    paired in a single shuffle, and only games with more rows need a join. Rows with a null
    `game_key`, such as byes, bypass both to avoid skew on the null key. A small table is joined
    in full, since a broadcast is cheaper than splitting its games by row count.
    """
    df = materialize(df)
    games_df = df.filter(F.isnotnull("game_key"))
    null_key_df = df.filter(F.isnull("game_key"))
    if fits_one_task(df):
        return union_tables(
            [_with_opponent_by_lookup(games_df, columns, order_by), null_key_df]
        )
    may_have_extra_rows = may_exceed_key_count(games_df, ["game_key"], usual=2)
    return union_tables(
        [
            _with_opponent_by_swap(
                games_df.filter(~may_have_extra_rows), columns, order_by
            ),
            _with_opponent_by_lookup(
                games_df.filter(may_have_extra_rows), columns, order_by
            ),
            null_key_df,
        ]
    )


def _with_opponent_by_swap(
    games_df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add opponent columns using lead and lag, for games with at most two rows."""
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    game_window = Window.partitionBy("game_key").orderBy(*sort_keys)
    team_struct = F.struct(*dict.fromkeys(["team_key", *columns]))
    # Listed in reverse sort order so coalesce picks the last match. A team listed against itself
    # may be its own opponent row.
    candidates = {
        "_next": F.lead(team_struct).over(game_window),
        "_own": team_struct,
        "_previous": F.lag(team_struct).over(game_window),
    }
    matching_candidates = [
        F.when(F.col(name)["team_key"] == F.col("opponent_key"), F.col(name))
        for name in candidates
    ]
    # Repartition and sort first to keep the copy in `team_struct` out of the shuffle and the sort.
    sorted_df = games_df.repartition("game_key").sortWithinPartitions(
        "game_key", *sort_keys
    )
    paired_df = sorted_df.withColumns(candidates).withColumn(
        "_mirror", F.coalesce(*matching_candidates)
    )
    return paired_df.select(
        *games_df.columns,
        F.when(F.isnotnull("_mirror"), True).alias("has_opponent_row"),
        *[F.col("_mirror")[name].alias(of_opponent(name)) for name in columns],
    )


def _with_opponent_by_lookup(
    games_df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add opponent columns using a self-join, for games of any row count, which may span tasks."""
    team_games_df = games_df.select(
        *dict.fromkeys([*TEAM_GAME_KEY, *order_by, *columns])
    )
    deduped_df = with_uniqueness_check(
        dedup_keep_last(team_games_df, TEAM_GAME_KEY, nulls_last_sort_keys(order_by)),
        TEAM_GAME_KEY,
    )
    opponent_df = deduped_df.select(
        "game_key",
        F.col("team_key").alias("opponent_key"),
        F.lit(True).alias("has_opponent_row"),
        *[F.col(name).alias(of_opponent(name)) for name in columns],
    )
    return lookup(games_df, opponent_df, ["game_key", "opponent_key"])


def with_league_fallback(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Fill null form with the league means. Opponent form stays null without an opponent row."""
    fallbacks = {
        rolling(name): (rolling(name), F.lit(mean)) for name, mean in means.items()
    }
    if "has_opponent_row" in df.columns:
        has_opponent = F.col("has_opponent_row")
        for name, mean in means.items():
            column = of_opponent(rolling(name))
            fallbacks[column] = (column, F.when(has_opponent, mean))
    return coalesce_columns(df, fallbacks)
