-- Forecasts with missing predictions as null, their run's cutoff and their predicted outcome.
WITH finite AS (
    SELECT
        forecast_id, run_at, season, week, kickoff_at, team, opponent, home_away,
        CASE WHEN isfinite(COLUMNS('^pred_')) THEN COLUMNS('^pred_') END AS "\0"
    FROM forecast_rows
)
SELECT
    *,
    timezone('America/New_York', timezone('UTC', run_at))::DATE::TIMESTAMP AS cutoff,
    kickoff_at::DATE AS game_date,
    pred_team_score - pred_opponent_score AS called_margin,
    ((pred_team_score > pred_opponent_score) IS TRUE)::INTEGER AS called_win
FROM finite
