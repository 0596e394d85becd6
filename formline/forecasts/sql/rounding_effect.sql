-- uses: grade_forecasts, tidy_forecasts
WITH rounded AS (
    SELECT
        g.*,
        round_even(pred_team_score, 0) - round_even(pred_opponent_score, 0) AS rounded_margin,
        (rounded_margin > 0)::INTEGER AS rounded_win
    FROM grade_forecasts g JOIN tidy_forecasts USING (forecast_id)
    WHERE known AND called_margin IS NOT NULL
)
SELECT
    run_at,
    count(*) AS known_rows,
    count(*) FILTER (rounded_margin = 0) AS rounded_ties,
    count(*) FILTER (rounded_win <> pred_win) AS flipped,
    avg(correct::INTEGER) AS accuracy,
    avg((rounded_win = actual_win)::INTEGER) AS accuracy_rounded
FROM rounded
GROUP BY run_at
