-- uses: tidy_forecasts
SELECT
    team, opponent, game_date, forecast_id, run_at,
    min(run_at) OVER fixture AS first_run_at,
    season, week, kickoff_at, COLUMNS('^pred_')
FROM tidy_forecasts
WINDOW fixture AS (PARTITION BY team, opponent, game_date)
QUALIFY row_number() OVER (fixture ORDER BY run_at DESC, forecast_id DESC) = 1
