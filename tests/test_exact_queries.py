"""Check queries with exact results against their SQL or plain Python reference implementations."""

from __future__ import annotations

from random import Random

import pytest
from formline.matches.inputs import read_clean_matches
from formline.quality.names import resolve_team_aliases
from formline.schemas import TABLE_SCHEMAS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import make_match_record, write_table


@pytest.mark.parametrize("crowd", [0, 3])
def test_alias_votes_are_exact_with_skewed_game_keys(spark, tmp_path, crowd):
    rng = Random(crowd)

    def make_random_game(team, opponent):
        day = rng.randrange(1, 9)
        scores = rng.choices([0, 7], k=2)
        return make_match_record(team, opponent, f"October {day}", *scores)

    def make_random_names(prefix):
        return [f"{prefix}{rng.randrange(40)}" for _ in range(120)]

    records = [
        make_random_game("GUEST", alias)
        for alias in [*make_random_names("Alias "), *["GUEST"] * 8]
    ]
    records += [make_random_game(code, "GUEST") for code in make_random_names("T")]
    # Give one alias and one code long histories, with other candidates matching each of their games.
    for date in (
        f"{month} {day}" for month in ("October", "November") for day in range(1, 31)
    ):
        records += [
            make_match_record("GUEST", alias, date, 7, 0)
            for alias in ("Old", *make_random_names("Alias ")[:2])
        ]
        records += [
            make_match_record(code, "GUEST", date, 0, 7)
            for code in ("NEW", *make_random_names("T")[:4])
        ]
    for name in TABLE_SCHEMAS:
        rows = [
            {"row_id": i} | record
            for i, record in enumerate(records)
            if name == "match_rows"
        ]
        write_table(tmp_path / f"{name}.parquet", name, rows)
    aliases_df = resolve_team_aliases(read_clean_matches(spark, str(tmp_path)), crowd)
    assert_matches_sql(aliases_df, str(tmp_path), "resolve_team_aliases")


@pytest.mark.parametrize(
    "other",
    [
        [],
        [(1, 2.0), (1, 2.0)],
        [(1, 2.0001)],
        [(1, None)],
        [(2, 2.0)],
        [(1, float("nan"))],
    ],
)
def test_assert_same_rows_fails_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
