-- uses: tidy_forecasts
WITH kept AS (
    SELECT * FROM tidy_forecasts
    WHERE called_margin IS NOT NULL
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY team, opponent, game_date, run_at)
)
SELECT
    forecast_id, team, opponent, game_date, run_at,
    lag(run_at) OVER series AS prev_run_at,
    called_margin AS pred_margin,
    lag(called_margin) OVER series AS prev_pred_margin,
    called_margin - lag(called_margin) OVER series AS margin_change,
    called_win <> lag(called_win) OVER series AS flipped
FROM kept
WINDOW series AS (PARTITION BY team, opponent, game_date ORDER BY run_at)
QUALIFY prev_run_at IS NOT NULL
