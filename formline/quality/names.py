"""Checks for team names missing from the lookup table, whose games lose all opponent features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.games import is_played
from formline.matches.cleaning import deduplicate_team_games
from formline.matches.teams import build_team_code_lookup
from formline.operators.frames import union_tables
from formline.operators.keyed import lookup
from formline.operators.ranking import top_n_per_group
from formline.schemas import SCORE_COLUMNS
from formline.sources.workspace import materialize


def find_unknown_team_names(parsed_df: DataFrame, teams: DataFrame) -> DataFrame:
    """Return team and opponent spellings that match no known team code or name."""
    spelling_counts = (
        parsed_df.unpivot(
            ["season", "kickoff_at"], ["team", "opponent"], "source_column", "spelling"
        )
        .dropna(subset="spelling")
        .groupBy("source_column", "spelling")
        .agg(
            F.count("*").alias("row_count"),
            F.count("kickoff_at").alias("dated_rows"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    return lookup(spelling_counts, build_team_code_lookup(teams), ["spelling"], "anti")


def resolve_team_aliases(clean_df: DataFrame, skew_threshold: int = 16) -> DataFrame:
    """Propose a team code for each opponent spelling whose games have no mirror row.

    An unpaired row "T played `alias`" (an alias row) and another "`code` played T" (a code row)
    describe the same game if they have the same kickoff and mirrored scores. The `description`
    struct is the join key for this match. Each matching pair is one vote for mapping the alias to
    the code. The code with the most votes wins, with ties broken by the smallest code.

    All guest teams share one team key, so the join key can be heavily skewed. All pairs are
    enumerated only for keys with at most `skew_threshold` code rows, and for aliases and codes
    with so many rows that a direct join is cheaper. The remaining rows generate only the candidate
    codes that could win, whose votes are then counted exactly. `skew_threshold` never changes the
    result.
    """
    unpaired_df = _find_unpaired_games(clean_df)
    key_counts = unpaired_df.groupBy(F.col("mirrored").alias("description")).agg(
        F.count("*").alias("size")
    )
    # A team listed against itself in a tied game is its own mirror, and must not vote for itself.
    self_match_code = F.when(
        F.col("description") == F.col("mirrored"), F.col("team_key")
    ).alias("itself")
    alias_rows, code_rows = (
        materialize(lookup(side_df, key_counts, ["description"], "inner"))
        for side_df in (
            unpaired_df.select(
                F.col("opponent_key").alias("alias"), "description", self_match_code
            ),
            unpaired_df.select("team_key", "mirrored").toDF("code", "description"),
        )
    )
    is_skewed = F.col("size") > skew_threshold
    skewed_aliases = alias_rows.filter(is_skewed)
    skewed_codes = code_rows.filter(is_skewed)
    direct_aliases, remaining_aliases = _split_by_join_cost(
        skewed_aliases, "alias", skewed_codes
    )
    direct_codes, remaining_codes = _split_by_join_cost(
        skewed_codes, "code", skewed_aliases
    )
    direct_pairs = union_tables(
        lookup(left, right.drop("size"), ["description"], "inner")
        for left, right in (
            (alias_rows.filter(~is_skewed).unionByName(direct_aliases), code_rows),
            (remaining_aliases, direct_codes),
        )
    )
    candidates = direct_pairs.select("alias", "code").union(
        _find_candidate_codes(remaining_aliases, remaining_codes)
    )
    candidate_pairs = lookup(
        candidates.distinct(), remaining_aliases, ["alias"], "inner"
    )
    confirmed_pairs = lookup(
        candidate_pairs, remaining_codes, ["description", "code"], "semi"
    )
    vote_counts = (
        union_tables([direct_pairs, confirmed_pairs])
        .filter(~F.col("code").eqNullSafe(F.col("itself")))
        .groupBy("alias", "code")
        .agg(F.count("*").alias("votes"))
    )
    totals = alias_rows.groupBy("alias").agg(
        (F.sum("size") - F.count("itself")).alias("total_votes")
    )
    top_codes = top_n_per_group(vote_counts, ["alias"], [F.desc("votes"), "code"], 1)
    return top_codes.drop("position").join(totals, "alias")


def _split_by_join_cost(
    df: DataFrame, group_column: str, other_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the rows that match `other_df` into those cheaper to join directly and the rest.

    A direct join is cheaper when a group has more self-join pairs than matches in `other_df`.
    """
    match_counts = other_df.groupBy("description").agg(F.count("*").alias("partners"))
    matched_df = materialize(lookup(df, match_counts, ["description"], "inner"))
    is_direct_cheaper = F.count("*") * (F.count("*") - 1) / 2 > F.sum("partners")
    direct_groups = (
        matched_df.groupBy(group_column)
        .agg(is_direct_cheaper.alias("is_long"))
        .filter("is_long")
    )
    flagged_df = materialize(
        lookup(matched_df.drop("partners"), direct_groups, [group_column])
    )
    return tuple(
        flagged_df.filter(condition).drop("is_long")
        for condition in ("is_long", "is_long IS NULL")
    )


def _find_candidate_codes(alias_rows: DataFrame, code_rows: DataFrame) -> DataFrame:
    """Return the (`alias`, `code`) pairs that could win based on these rows alone.

    With one vote, only the smallest code for a `description` can win, or the second smallest if
    the first is a self-match. A code with more votes shares at least two descriptions with the
    alias, so it is found by joining on pairs of descriptions, a far more selective key.
    """

    def build_description_pairs(df: DataFrame, group_column: str) -> DataFrame:
        left, right = (
            df.select(group_column, F.col("description").alias(name))
            for name in ("a", "b")
        )
        return left.join(right, group_column).filter(F.col("a") < F.col("b"))

    smallest_codes = top_n_per_group(
        code_rows.select("description", "code"), ["description"], ["code"], 2
    )
    single_vote_df = lookup(alias_rows, smallest_codes, ["description"], "inner")
    multi_vote_df = build_description_pairs(alias_rows, "alias").join(
        build_description_pairs(code_rows, "code"), ["a", "b"]
    )
    return single_vote_df.select("alias", "code").union(
        multi_vote_df.select("alias", "code")
    )


def _find_unpaired_games(clean_df: DataFrame) -> DataFrame:
    """Return deduplicated played games that have no mirror row, with a join key for each side."""
    side_count = F.count("*").over(Window.partitionBy("game_key"))
    deduplicated_df = deduplicate_team_games(clean_df, SCORE_COLUMNS).withColumn(
        "sides", side_count
    )
    key_type = "struct<team: string, kickoff_at: timestamp_ntz, scored: double, conceded: double>"
    return materialize(
        deduplicated_df.filter((F.col("sides") == 1) & is_played()).select(
            "row_id",
            "team_key",
            "opponent_key",
            F.struct("team_key", "kickoff_at", *SCORE_COLUMNS)
            .cast(key_type)
            .alias("description"),
            F.struct("opponent_key", "kickoff_at", *reversed(SCORE_COLUMNS))
            .cast(key_type)
            .alias("mirrored"),
        )
    )
