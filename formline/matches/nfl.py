"""Default team lookup table, used by the CLI when none is provided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formline.schemas import TABLE_SCHEMAS

# The 32 NFL teams, ordered by division. Maps the code in a team's page URLs to its full name.
NFL_TEAMS = {
    "BUF": "Buffalo Bills",
    "MIA": "Miami Dolphins",
    "NYJ": "New York Jets",
    "NWE": "New England Patriots",
    "RAV": "Baltimore Ravens",
    "PIT": "Pittsburgh Steelers",
    "CIN": "Cincinnati Bengals",
    "CLE": "Cleveland Browns",
    "HTX": "Houston Texans",
    "CLT": "Indianapolis Colts",
    "JAX": "Jacksonville Jaguars",
    "OTI": "Tennessee Titans",
    "KAN": "Kansas City Chiefs",
    "SDG": "Los Angeles Chargers",
    "DEN": "Denver Broncos",
    "RAI": "Las Vegas Raiders",
    "PHI": "Philadelphia Eagles",
    "DAL": "Dallas Cowboys",
    "NYG": "New York Giants",
    "WAS": "Washington Commanders",
    "DET": "Detroit Lions",
    "MIN": "Minnesota Vikings",
    "GNB": "Green Bay Packers",
    "CHI": "Chicago Bears",
    "TAM": "Tampa Bay Buccaneers",
    "ATL": "Atlanta Falcons",
    "CAR": "Carolina Panthers",
    "NOR": "New Orleans Saints",
    "LAR": "Los Angeles Rams",
    "SEA": "Seattle Seahawks",
    "CRD": "Arizona Cardinals",
    "SFO": "San Francisco 49ers",
}


def create_nfl_teams_df(spark: SparkSession) -> DataFrame:
    """Create a team lookup table from `NFL_TEAMS`."""
    return spark.createDataFrame(list(NFL_TEAMS.items()), TABLE_SCHEMAS["team_names"])
