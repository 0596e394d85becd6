"""Nearest-neighbour search for past games similar to an upcoming one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.features.matchups import build_matchup_form
from formline.functions.games import is_played, margin
from formline.matches.cleaning import GAME_ORDER
from formline.operators.frames import split_by_time
from formline.operators.neighbours import nearest_neighbours
from formline.schemas import SCORE_COLUMNS, of_opponent, rolling
from formline.sources.workspace import materialize

_TEAM_FORM_COLUMNS = tuple(map(rolling, SCORE_COLUMNS))
SCORING_FORM_COLUMNS = (*_TEAM_FORM_COLUMNS, *map(of_opponent, _TEAM_FORM_COLUMNS))


def similar_matchups(matches: DataFrame, cutoff: datetime, k: int = 5) -> DataFrame:
    """Find the `k` nearest played rows up to the cutoff for each row after it.

    Distance is measured over `SCORING_FORM_COLUMNS`.
    """
    form = build_matchup_form(matches, SCORE_COLUMNS, cutoff).dropna(
        subset=SCORING_FORM_COLUMNS
    )
    features = materialize(
        form.select(*GAME_ORDER, *SCORE_COLUMNS, *SCORING_FORM_COLUMNS)
    )

    past, upcoming = split_by_time(features, "kickoff_at", cutoff)
    candidates = past.filter(is_played()).select(
        F.col("row_id").alias("past_row_id"),
        margin().alias("past_margin"),
        *SCORING_FORM_COLUMNS,
    )
    queries = upcoming.select("row_id", *SCORING_FORM_COLUMNS)
    neighbours = nearest_neighbours(
        queries, candidates, SCORING_FORM_COLUMNS, "past_row_id", k
    )
    return neighbours.select(
        "row_id", "position", "past_row_id", "distance", "past_margin"
    )
