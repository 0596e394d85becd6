"""Tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from formline.functions import csv_text, dates, games, numbers, text
from tests.support import plain_ingest


def assert_column_cases(spark, schema, column, cases):
    """Check a column expression against cases of the form (*input_values, expected)."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema).coalesce(1)
    assert [row[0] for row in input_df.select(column).collect()] == [
        case[-1] for case in cases
    ]


def test_to_number_parses_only_finite_decimals(spark):
    valid = [("7", 7.0), ("7.", 7.0), (".5", 0.5), (" -1e2\t", -100.0), ("+3\n", 3.0)]
    invalid = [
        None,
        "",
        "NA",
        "NaN",
        "inf",
        "1e999",
        "7d",
        "0x1p3",
        "3,400",
        "٧",
        "\N{NBSP}7",
    ]
    assert_column_cases(
        spark,
        "t string",
        numbers.to_number("t"),
        valid + [(value, None) for value in invalid],
    )


@settings(max_examples=4)
@given(
    st.lists(
        st.text("0179.+-eEdf ,\n", max_size=6), min_size=150, max_size=150, unique=True
    )
)
def test_to_number_matches_reference_parser(spark, values):
    cases = [(value, plain_ingest.parse_number(value)) for value in values]
    assert_column_cases(spark, "t string", numbers.to_number("t"), cases)


def test_to_integer_accepts_only_int32_values(spark):
    cases = [("7.0", 7), ("2e3", 2000), ("7.5", None)]
    cases += [("-2147483648", -(2**31)), ("2147483648", None)]
    assert_column_cases(spark, "t string", numbers.to_integer("t"), cases)


def test_thousands_separators_are_stripped_only_from_numbers(spark):
    cases = [
        ("3,400", "3400"),
        ("Leeds, late", "Leeds, late"),
        (",", ","),
        (None, None),
    ]
    assert_column_cases(
        spark, "t string", numbers.strip_thousands_separators("t"), cases
    )


def test_clip_and_finite_or_null_preserve_nulls(spark):
    assert_column_cases(
        spark,
        "x int",
        numbers.clip("x", 3, 21),
        [(None, None), (2, 3), (7, 7), (240, 21)],
    )
    cases = [(1.5, 1.5), (math.nan, None), (-math.inf, None), (None, None)]
    assert_column_cases(spark, "x double", numbers.finite_or_null("x"), cases)


def test_text_cleaning(spark):
    cases = [("\t1:00PM ET\n", "1:00PM"), ("1:00pm et", "1:00pm et"), (None, None)]
    assert_column_cases(spark, "t string", text.clean_text("t", remove="ET"), cases)
    cases = [("", None), ("#N/A N/A", None), ("na", "na"), (" NA", " NA")]
    assert_column_cases(spark, "t string", text.null_if_missing("t"), cases)


def test_parse_kickoff_returns_local_time_with_year_rollover(spark):
    cases = [
        ("September 7", "8:20PM ET", 2025, datetime(2025, 9, 7, 20, 20)),
        ("January 4", "1:00PM ET", 2025, datetime(2026, 1, 4, 13)),
        (" JANUARY\t 04", "01:0pm", 2025, datetime(2025, 1, 4, 13)),
        ("February 29", "12:00AM", 2023, datetime(2024, 2, 29)),
        ("March 9", "2:30AM ET", 2025, datetime(2025, 3, 9, 2, 30)),
        ("February 29", "1:00PM", 2024, None),
        ("Sep 7", "1:00PM", 2025, None),
        ("Playoffs", "1:00PM", 2025, None),
        ("September 7", "13:00PM", 2025, None),
        ("September 7", "1:00PM CT", 2025, None),
        ("September 7", None, 2025, None),
        ("January 4", "1:00PM", 2261, None),
        ("January 4", "1:00PM", 2**31 - 1, None),
    ]
    assert_column_cases(
        spark, "d string, t string, s int", dates.parse_kickoff("d", "t", "s"), cases
    )


def test_cutoff_helpers_convert_to_new_york_time(spark):
    cases = [
        (datetime(2025, 11, 2, 3), datetime(2025, 11, 1)),
        (datetime(2025, 11, 2, 4), datetime(2025, 11, 2)),
        (datetime(2025, 11, 3, 4, 30), datetime(2025, 11, 2)),
    ]
    assert_column_cases(spark, "t timestamp_ntz", dates.to_local_midnight("t"), cases)
    noon = dates.timestamp_ntz_literal(datetime(2025, 7, 1, 16, tzinfo=UTC))
    assert_column_cases(spark, "x int", noon, [(0, datetime(2025, 7, 1, 12))])


def test_elapsed_days_counts_full_days_across_dst(spark):
    cases = [
        (datetime(2025, 9, 7, 20, 20), datetime(2025, 9, 14, 13), 6),
        (datetime(2025, 3, 5, 13), datetime(2025, 3, 12, 13), 7),
        (None, datetime(2025, 9, 14), None),
    ]
    assert_column_cases(
        spark, "a timestamp_ntz, b timestamp_ntz", dates.elapsed_days("a", "b"), cases
    )


def test_game_key_is_independent_of_team_order(spark):
    sunday = datetime(2025, 9, 7, 23, 30)
    cases = [
        ("BBB", "AAA", sunday, "AAA|BBB|2025-09-07"),
        ("AAA", "BBB", sunday, "AAA|BBB|2025-09-07"),
        ("AAA", None, sunday, None),
        ("AAA", "BBB", None, None),
    ]
    assert_column_cases(
        spark,
        "a string, b string, t timestamp_ntz",
        games.game_key("a", "b", "t"),
        cases,
    )
    assert_column_cases(
        spark, "t timestamp_ntz", dates.format_weekday("t"), [(sunday, "Sun")]
    )


def test_ties_and_nulls_do_not_count_as_wins(spark):
    scores = [(20.4, 20.1), (20.0, 20.0), (None, 3.0)]
    for column_fn, outcomes in (
        (games.win_flag, [1, 0, 0]),
        (games.result_label, "WLL"),
    ):
        cases = [
            (*pair, outcome) for pair, outcome in zip(scores, outcomes, strict=True)
        ]
        assert_column_cases(spark, "a double, b double", column_fn("a", "b"), cases)
    assert_column_cases(
        spark, "r string", games.outcome_label("r"), [("W", 1), ("w", 0), (None, 0)]
    )


@settings(max_examples=4)
@given(
    st.lists(st.text('a ,"\r\n\\', max_size=5), min_size=120, max_size=120, unique=True)
)
def test_csv_parsing_round_trips_written_fields(spark, values):
    records = [values[i : i + 3] for i in range(0, len(values), 3)]
    body = io.StringIO()
    csv.writer(body).writerows(records)
    files_df = spark.createDataFrame([(f"\N{BOM}{body.getvalue()}\n",)], "body string")
    (raw_records,) = files_df.select(csv_text.split_csv_records("body")).first()
    assert_column_cases(
        spark,
        "r string",
        csv_text.split_csv_fields("r"),
        list(zip(raw_records, records, strict=True)),
    )


def test_csv_parsing_handles_long_fields_and_unclosed_quotes(spark):
    cases = [
        ('"' + 'x""' * 100_000 + '",b', ['x"' * 100_000, "b"]),
        ('"open,b', ['"open', "b"]),
    ]
    assert_column_cases(spark, "r string", csv_text.split_csv_fields("r"), cases)
