"""Default as-of dates for the named queries.

The jobs themselves take these as arguments. Cutoffs are New York wall-clock times: a game
that kicks off at or before the cutoff is historical, and a later one is still to be forecast.
"""

from datetime import datetime

LAST_SEASON = 2025
SEASON_COUNT = 5

CUTOFF = datetime(2025, 11, 1)
RESCORE_CUTOFF = datetime(2025, 12, 3)
BACKTEST_CUTOFF = datetime(2025, 9, 1)
TUNING_CUTOFF = datetime(2024, 8, 1)
TUNING_END = datetime(2025, 8, 1)
WALK_FORWARD_YEARS = (2022, 2023, 2024, 2025)

# Team codes shared by guest teams that belong to no league.
GUEST_TEAMS = ("GUEST",)
