"""Weekly Elo ratings.

All ratings update together at the end of a week, so weeks are processed sequentially. The calendar
bounds the number of iterations, and each takes one shuffle: a week's pairings are hash-partitioned
into shards, and each rating is routed to the shards in which its team plays next. To avoid skew, a
team with many opponents spans many shards. Each computes a partial rating delta, and the partial
results are summed after the next shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.dates import to_calendar_date
from formline.functions.games import margin
from formline.matches.cleaning import played_games
from formline.operators.frames import union_tables
from formline.session import clone_session
from formline.sources.workspace import checkpoint, materialize

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A rating advantage of this many points makes a win ten times as likely as a loss.
ELO_SCALE = 400.0
FIRST_DAY_OF_WEEK = "Tuesday"

_RATING_DELTAS_TYPE = "array<struct<week_start: date, games: bigint, move: double>>"
_WEEKS_PER_CHECKPOINT = 8
_MAX_SHARD_ROWS = 1_000_000
# Each iteration runs window functions over balanced shards, without joins or filters. These three
# optimizations cannot speed it up, and their planning overhead would exceed its run time.
_ITERATION_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's rating before and after every week in which it played."""
    spark = matches.sparkSession
    pairings = materialize(_aggregate_weekly_pairings(matches))
    rows_per_week = dict(pairings.groupBy("week_start").count().collect())
    max_week_rows = max(rows_per_week.values(), default=0)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(max_week_rows / _MAX_SHARD_ROWS),
    )

    sharded = pairings.withColumn(
        "shard", F.pmod(F.hash(*_ordered_team_pair()), F.lit(num_shards))
    )
    schedule = materialize(
        union_tables([sharded, _build_shard_routing(sharded)]).hint(
            "rebalance", "week_start"
        ),
        reader=clone_session(spark, _ITERATION_SPARK_CONF),
        partition_by="week_start",
    )
    first_weeks = schedule.filter("turn.is_debut")
    ratings = first_weeks.select(
        "shard", "team_key", F.lit(INITIAL_RATING).alias("part")
    )
    empty_deltas = F.array().cast(_RATING_DELTAS_TYPE)
    states = [ratings.withColumn("moves", empty_deltas)]
    weeks = sorted(rows_per_week)
    for start in range(0, len(weeks), _WEEKS_PER_CHECKPOINT):
        weekly_batches = [
            schedule.filter(F.col("week_start") == week)
            for week in weeks[start : start + _WEEKS_PER_CHECKPOINT]
        ]
        states.append(
            checkpoint(
                _apply_weekly_updates(
                    states[-1].withColumn("moves", empty_deltas),
                    weekly_batches,
                    num_shards,
                )
            )
        )
    return _accumulate_rating_deltas(
        materialize(union_tables(states).select("team_key", F.inline("moves")), spark)
    )


def _ordered_team_pair() -> tuple[Column, Column]:
    return F.least("team_key", "opponent_key"), F.greatest("team_key", "opponent_key")


def _aggregate_weekly_pairings(matches: DataFrame) -> DataFrame:
    """Aggregate `games` and `points` by week, team and opponent.

    Every pairing appears in both directions. A direction with no input row has zero games.
    """
    week_start = F.date_sub(
        F.next_day(to_calendar_date("kickoff_at"), FIRST_DAY_OF_WEEK), 7
    )
    outcome = (F.signum(margin()) + 1) / 2
    side_type = "struct<team_key: string, opponent_key: string, points: double>"
    sides = F.array(
        F.struct("team_key", "opponent_key", outcome).cast(side_type),
        F.struct("opponent_key", "team_key", F.lit(None)).cast(side_type),
    )
    return (
        played_games(matches)
        .select(week_start.alias("week_start"), F.inline(sides))
        .groupBy("week_start", "team_key", "opponent_key")
        .agg(F.count("points").alias("games"), F.sum("points").alias("points"))
    )


def _build_shard_routing(pairings: DataFrame) -> DataFrame:
    """Build the routing metadata for each week, shard and team, as the struct `turn`.

    It holds the team's `games` across all shards, its `next_shards`, and a `keeper` flag marking
    the primary shard, which forwards the previous rating along with its partial delta.
    """
    team_window = Window.partitionBy("team_key").orderBy("week_start")
    team_weeks = (
        pairings.groupBy("team_key", "week_start")
        .agg(F.sum("games").alias("games"), F.collect_set("shard").alias("shards"))
        .withColumn("next_shards", F.lead("shards").over(team_window))
        .withColumn("is_debut", F.row_number().over(team_window) == 1)
    )
    is_primary = (F.col("shard") == F.array_min("shards")).alias("keeper")
    routing = F.struct(
        "week_start", "games", "next_shards", "is_debut", is_primary
    ).alias("turn")
    team_shards = team_weeks.withColumn("shard", F.explode("shards"))
    return team_shards.select("week_start", "shard", "team_key", routing)


def _apply_weekly_updates(
    ratings: DataFrame, weekly_batches: Iterable[DataFrame], num_shards: int
) -> DataFrame:
    """Update the partial ratings (`part`) week by week, recording the deltas in `moves`.

    Each batch holds one week's pairings and routing rows. A team with no routing row that week
    keeps its rating and shards.
    """
    rating = F.col("rating")
    pair_window = Window.partitionBy("shard", *_ordered_team_pair()).orderBy("team_key")
    total_rating = (
        F.sum("part").over(Window.partitionBy("shard", "team_key")).alias("rating")
    )
    opponent_rating = F.coalesce(
        F.lead(rating).over(pair_window), F.lag(rating).over(pair_window), rating
    )
    expected_score = 1 / (1 + F.pow(10.0, (opponent_rating - rating) / ELO_SCALE))
    residual = (F.col("points") - F.col("games") * expected_score).alias("surprise")

    routing = F.any_value("turn", True)
    zero = F.lit(0.0)
    delta = K_FACTOR * F.try_divide(F.sum("surprise"), routing.games)
    base_rating = F.when(~routing.keeper, zero).otherwise(F.max(rating))
    delta_entry = F.array(F.struct(routing.week_start, routing.games, delta)).cast(
        _RATING_DELTAS_TYPE
    )
    agg_exprs = [
        (base_rating + F.coalesce(delta, zero)).alias("part"),
        F.concat(F.flatten(F.collect_list("moves")), delta_entry).alias("moves"),
        F.posexplode(F.coalesce(routing.next_shards, F.array("shard"))).alias(
            "copy", "next_shard"
        ),
    ]
    first_copy_deltas = F.when(F.col("copy") == 0, F.col("moves")).alias("moves")
    output_columns = [
        F.col("next_shard").alias("shard"),
        F.col("team_key"),
        F.col("part"),
        first_copy_deltas,
    ]

    for batch in weekly_batches:
        ratings = (
            union_tables([ratings, batch])
            .repartitionById(num_shards, "shard")
            .select("*", total_rating)
            .select("*", residual)
            .groupBy("shard", "team_key")
            .agg(*agg_exprs)
            .select(*output_columns)
        )
    return ratings


def _accumulate_rating_deltas(deltas: DataFrame) -> DataFrame:
    """Compute ratings as a running sum of deltas. Each window partition has one row per week."""
    weekly_deltas = (
        deltas.dropna(subset="move")
        .groupBy("team_key", "week_start", "games")
        .sum("move")
    )
    team_window = Window.partitionBy("team_key").orderBy("week_start")
    prior_total = F.sum("move").over(
        team_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rating_before = INITIAL_RATING + F.coalesce(prior_total, F.lit(0.0))
    rating_columns = {
        "rating_before": rating_before,
        "rating_after": rating_before + F.col("move"),
    }
    return (
        weekly_deltas.withColumnRenamed("sum(move)", "move")
        .withColumns(rating_columns)
        .drop("move")
    )
