"""League membership inferred from the graph of games, since match rows have no league column."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.games import kicks_off_by
from formline.operators.graph import connected_components
from formline.operators.keyed import lookup
from formline.settings import GUEST_TEAMS
from formline.sources.workspace import materialize


def league_groups(
    matches: DataFrame, cutoff: datetime, guest_teams: Sequence[str] = GUEST_TEAMS
) -> DataFrame:
    """Return each team's connected component, with its size and mean score up to the cutoff.

    `guest_teams` are excluded because they play in every league and would merge all components.
    An opponent with no rows of its own, such as a bye, creates no edge.
    """
    score = F.when(kicks_off_by(cutoff), F.col("team_score"))
    pairs = materialize(
        matches.filter(~F.col("team_key").isin(list(guest_teams)))
        .groupBy("team_key", "opponent_key")
        .agg(F.sum(score).alias("points"), F.count(score).alias("games"))
    )
    points, games = F.sum("points"), F.sum("games")
    teams = pairs.groupBy("team_key").agg(points.alias("points"), games.alias("games"))

    known_opponents = teams.select(F.col("team_key").alias("opponent_key"))
    edges = lookup(
        pairs.select("team_key", "opponent_key"),
        known_opponents,
        ["opponent_key"],
        "semi",
    )
    components = connected_components(edges).toDF("team_key", "root")
    members = lookup(teams, components, ["team_key"]).withColumn(
        "group_key", F.coalesce("root", "team_key")
    )
    group_stats = members.groupBy("group_key").agg(
        F.count("*").alias("group_size"),
        F.try_divide(points, games).alias("group_mean_score"),
    )
    return lookup(members.select("team_key", "group_key"), group_stats, ["group_key"])
