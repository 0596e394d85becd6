-- uses: tidy_forecasts, clean_rows
SELECT
    forecast_id, run_at, row_id, team_score, opponent_score,
    played IS TRUE AS known,
    called_win AS pred_win,
    ((margin > 0) IS TRUE)::INTEGER AS actual_win,
    CASE WHEN played THEN pred_win = actual_win END AS correct
FROM tidy_forecasts f
LEFT JOIN clean_rows m
    ON m.team = f.team AND m.opponent = f.opponent AND m.kickoff_at::DATE = f.game_date
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY m.kickoff_at DESC, row_id DESC) = 1
