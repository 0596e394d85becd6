"""Map between team codes and names using a lookup table of (code, name) rows.

The table grows with the number of leagues, so it is joined without a broadcast hint. Matching is
exact, and unmatched values pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.frames import require_columns
from formline.operators.keyed import lookup


def build_team_code_lookup(teams: DataFrame) -> DataFrame:
    """Map each `spelling` to a `code`: a code maps to itself, and a name to its maximum code."""
    require_columns(teams, ["code", "name"], "the team dictionary")
    spellings_df = teams.select(
        "code", F.explode(F.array("code", "name")).alias("spelling")
    )
    is_code = F.bool_or(F.col("spelling") == F.col("code"))
    code = F.when(is_code, F.col("spelling")).otherwise(F.max("code"))
    return spellings_df.groupBy("spelling").agg(code.alias("code"))


def with_canonical_key(
    df: DataFrame, input_col: str, teams: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the canonical code for the team name or code in `input_col`."""
    mapping_df = build_team_code_lookup(teams).filter(
        F.col("spelling") != F.col("code")
    )
    return translate(df, input_col, mapping_df, output_col)


def with_display_name(
    df: DataFrame, input_col: str, teams: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the full name for the team code in `input_col`."""
    return translate(df, input_col, teams.select("code", "name"), output_col)


def with_team_keys(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `team_key` and `opponent_key`, the codes of `team` and `opponent`."""
    keyed_df = with_canonical_key(df, "team", teams, "team_key")
    return with_canonical_key(keyed_df, "opponent", teams, "opponent_key")


def translate(
    df: DataFrame, input_col: str, mapping_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` by mapping `input_col` through (key, value) rows; keep unmatched values."""
    joined_df = lookup(df, mapping_df.toDF(input_col, "_translation"), [input_col])
    return joined_df.withColumn(output_col, F.coalesce("_translation", input_col)).drop(
        "_translation"
    )
