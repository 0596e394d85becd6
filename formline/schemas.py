"""Column lists and schemas of the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable


def fields(names: Iterable[str], data_type: str) -> str:
    """Return the DDL for several columns of the same type."""
    return ", ".join(f"`{name}` {data_type}" for name in names)


def rolling(statistic: str) -> str:
    """Return the column name for a team's rolling form in a statistic."""
    return f"{statistic}_rolling"


def of_opponent(column: str) -> str:
    """Return the column name for the opponent's value of a feature."""
    return f"{column}_opp"


def predicted(statistic: str) -> str:
    """Return the column name for the predicted value of a statistic."""
    return f"pred_{statistic}"


# Maps each schedule page header (its two levels joined by "_") to its
# match column, in page order.
PAGE_HEADERS = {
    "Unnamed: 0_level_0_Week": "week",
    "Unnamed: 1_level_0_Day": "day",
    "Unnamed: 2_level_0_Date": "date",
    "Unnamed: 3_level_0_Unnamed: 3_level_1": "time",
    "Unnamed: 4_level_0_Unnamed: 4_level_1": "boxscore_link",
    "Unnamed: 5_level_0_Unnamed: 5_level_1": "result",
    "Unnamed: 6_level_0_OT": "overtime",
    "Unnamed: 7_level_0_Rec": "record",
    "Unnamed: 8_level_0_Unnamed: 8_level_1": "home_away",
    "Unnamed: 9_level_0_Opp": "opponent",
    "Score_Tm": "team_score",
    "Score_Opp": "opponent_score",
    "Offense_1stD": "offense_first_downs",
    "Offense_TotYd": "offense_total_yards",
    "Offense_PassY": "offense_passing_yards",
    "Offense_RushY": "offense_rushing_yards",
    "Offense_TO": "offense_turnovers",
    "Defense_1stD": "defense_first_downs_allowed",
    "Defense_TotYd": "defense_total_yards_allowed",
    "Defense_PassY": "defense_passing_yards_allowed",
    "Defense_RushY": "defense_rushing_yards_allowed",
    "Defense_TO": "defense_turnovers_forced",
    "Expected Points_Offense": "expected_points_offense",
    "Expected Points_Defense": "expected_points_defense",
    "Expected Points_Sp. Tms": "expected_points_special_teams",
}

CELL_COLUMNS = tuple(PAGE_HEADERS.values())
MATCH_COLUMNS = (*CELL_COLUMNS, "team", "season")

SCORE_COLUMNS = ("team_score", "opponent_score")
OFFENSE_COLUMNS = tuple(name for name in CELL_COLUMNS if name.startswith("offense_"))
DEFENSE_COLUMNS = tuple(name for name in CELL_COLUMNS if name.startswith("defense_"))
EXPECTED_POINTS_COLUMNS = tuple(
    name for name in CELL_COLUMNS if name.startswith("expected_points_")
)
STAT_COLUMNS = (
    *SCORE_COLUMNS,
    *OFFENSE_COLUMNS,
    *DEFENSE_COLUMNS,
    *EXPECTED_POINTS_COLUMNS,
)

# Natural key of raw string columns that identifies a schedule entry across scrapes.
ENTRY_KEY = ("team", "season", "week", "opponent")

PREDICTOR_GROUPS = {
    "context": ("home_away_code", "opp_code", "day_code", "hour"),
    "form": tuple(rolling(name) for name in STAT_COLUMNS),
    "opponent_form": tuple(of_opponent(rolling(name)) for name in STAT_COLUMNS),
    "rest": ("rest_days", "rest_days_opp"),
}
PREDICTOR_COLUMNS = tuple(name for group in PREDICTOR_GROUPS.values() for name in group)

PREDICTION_COLUMNS = tuple(predicted(name) for name in STAT_COLUMNS)
FORECAST_COLUMNS = (
    "season",
    "week",
    "day",
    "kickoff_at",
    "pred_result",
    "team",
    "opponent",
    "home_away",
    *PREDICTION_COLUMNS,
)

MATCH_FIELDS = fields(MATCH_COLUMNS, "string")
FORECAST_FILE_SCHEMA = (
    "season int, week int, day string, kickoff_at timestamp_ntz, pred_result string, "
    f"team string, opponent string, home_away string, {fields(PREDICTION_COLUMNS, 'double')}"
)

TABLE_SCHEMAS = {
    "match_rows": f"row_id bigint, {MATCH_FIELDS}",
    "match_updates": (
        f"update_id bigint, scraped_at timestamp_ntz, received_at timestamp_ntz, {MATCH_FIELDS}"
    ),
    "match_files": "file_id bigint, file_path string, body string",
    "site_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "team_names": "code string, name string",
    "forecast_rows": (
        "forecast_id bigint, run_at timestamp_ntz, season int, week int, kickoff_at timestamp_ntz, "
        f"team string, opponent string, home_away string, {fields(PREDICTION_COLUMNS, 'double')}"
    ),
}
