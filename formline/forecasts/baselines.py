"""Compare published forecasts with simple heuristic baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.games import margin, predicted_margin, venue
from formline.functions.numbers import fraction_where
from formline.operators.frames import aggregate_by_name

# Conventional home-field advantage, in points.
HOME_ADVANTAGE = 3.0


def forecast_baselines(graded: DataFrame, form_features: DataFrame) -> DataFrame:
    """Compute win accuracy and margin MAE for each run and two baselines on the same games.

    The `host` baseline favours the home team by `HOME_ADVANTAGE`. The `form` baseline predicts half
    the difference between the teams' recent margins, taken from `features_as_of` to avoid leakage.
    """
    venue_type = venue("home_away")
    team_margin = F.col("points_for") - F.col("points_against")
    opponent_margin = F.col("points_for_opp") - F.col("points_against_opp")
    predictions = {
        "forecast": predicted_margin(),
        "host": F.when(venue_type == "home", HOME_ADVANTAGE)
        .when(venue_type == "away", -HOME_ADVANTAGE)
        .otherwise(0),
        "form": (team_margin - opponent_margin) / 2,
    }

    def build_metrics(method: str) -> dict[str, Column]:
        return {
            "games": F.count("*"),
            "accuracy": fraction_where((predictions[method] > 0) == (margin() > 0)),
            "margin_mae": F.avg(F.abs(predictions[method] - margin())),
        }

    games = graded.filter("known").join(form_features, "forecast_id")
    comparable = games.filter(
        predictions["forecast"].isNotNull() & predictions["form"].isNotNull()
    )
    return aggregate_by_name(
        comparable, ["run_at"], "method", predictions, build_metrics
    )
