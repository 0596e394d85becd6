-- uses: grade_forecasts, tidy_forecasts
SELECT
    least(greatest(floor(called_margin / 3) * 3, -21), 21)::INTEGER AS band,
    count(*) AS known_rows,
    avg(actual_win) AS win_rate,
    avg(called_margin) AS mean_pred_margin,
    avg(team_score - opponent_score) AS mean_margin
FROM grade_forecasts JOIN tidy_forecasts USING (forecast_id)
WHERE known AND called_margin IS NOT NULL
GROUP BY band
