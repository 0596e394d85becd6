"""Feature inputs computed over the whole table: league means and category codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.games import kicks_off_by
from formline.functions.numbers import HEADROOM
from formline.matches.cleaning import parse_matches
from formline.matches.teams import with_canonical_key, translate
from formline.operators.frames import distinct_values, aggregate_by_name, union_tables
from formline.operators.keyed import lookup
from formline.operators.ranking import build_category_codes
from formline.schemas import STAT_COLUMNS
from formline.session import run_concurrently
from formline.sources.workspace import materialize

# Maps each encoded predictor to its source string column.
CATEGORICAL_COLUMNS = {"home_away_code": "home_away", "opp_code": "opponent_key"}
UNKNOWN_CATEGORY_CODE = -1


def league_means(
    parsed: DataFrame, cutoff: datetime, statistics: Sequence[str] = STAT_COLUMNS
) -> DataFrame:
    """Compute each statistic's `value_count` and `league_mean` up to the cutoff.

    The mean defaults to 0.0 for a statistic with no values.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        mean = F.avg(F.col(name) / HEADROOM) * HEADROOM
        return {
            "value_count": F.count(name),
            "league_mean": F.coalesce(mean, F.lit(0.0)),
        }

    return aggregate_by_name(
        parsed.filter(kicks_off_by(cutoff)),
        [],
        "statistic",
        statistics,
        build_aggregates,
    )


def league_mean_values(
    parsed: DataFrame, cutoff: datetime, statistics: Sequence[str] = STAT_COLUMNS
) -> dict[str, float]:
    """Collect `league_means` into a dict keyed by statistic."""
    means_df = league_means(parsed, cutoff, statistics)
    return {row.statistic: row.league_mean for row in means_df.collect()}


def build_code_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Build a (value, code) lookup table for each categorical predictor.

    The tables are materialized so that Spark knows their size when choosing a join strategy.
    """

    def build_code_table(column: str) -> DataFrame:
        return materialize(build_category_codes(df, column))

    jobs = [
        partial(build_code_table, column) for column in CATEGORICAL_COLUMNS.values()
    ]
    return dict(
        zip(CATEGORICAL_COLUMNS, run_concurrently(df.sparkSession, jobs), strict=True)
    )


def with_category_codes(
    df: DataFrame, code_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an encoded column per code table. Null and unseen values get `UNKNOWN_CATEGORY_CODE`."""
    for predictor, codes_df in code_tables.items():
        column = CATEGORICAL_COLUMNS[predictor]
        df = lookup(df, codes_df.toDF(column, predictor), [column])
    return df.fillna(UNKNOWN_CATEGORY_CODE, list(code_tables))


def encode_matches(
    matches: DataFrame, teams: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return parsed rows with `team_key`, `opponent_key` and category codes, plus the code tables.

    Keys and codes are computed once per distinct string. A single join then adds both the
    opponent's key and its code, and the team lookup contains only names from the `team` column.
    """
    parsed = parse_matches(matches)
    distinct_df = materialize(
        distinct_values(matches, ["team", "opponent", "home_away"])
    )
    team_keys_df, opponent_keys_df = (
        with_canonical_key(
            distinct_df.select(column).dropna(), column, teams, f"{column}_key"
        )
        for column in ("team", "opponent")
    )
    team_keys_df = team_keys_df.filter(F.col("team") != F.col("team_key"))
    jobs = [
        partial(materialize, keys_df) for keys_df in (team_keys_df, opponent_keys_df)
    ]
    team_lookup_df, opponent_lookup_df = run_concurrently(matches.sparkSession, jobs)
    code_tables = build_code_tables(
        union_tables([opponent_lookup_df, distinct_df.select("home_away")])
    )
    opponent_lookup_df = materialize(
        with_category_codes(opponent_lookup_df, {"opp_code": code_tables["opp_code"]})
    )

    df = translate(parsed, "team", team_lookup_df, "team_key")
    df = with_category_codes(df, {"home_away_code": code_tables["home_away_code"]})
    return (
        lookup(df, opponent_lookup_df, ["opponent"]).fillna(
            UNKNOWN_CATEGORY_CODE, "opp_code"
        ),
        code_tables,
    )
