-- uses: grade_forecasts, tidy_forecasts
SELECT
    floor((epoch_us(kickoff_at) - epoch_us(cutoff)) / (168 * 3600e6))::INTEGER AS lead_weeks,
    count(*) AS known_rows,
    avg(correct::INTEGER) AS accuracy,
    avg(abs(called_margin - (team_score - opponent_score))) AS margin_mae
FROM grade_forecasts JOIN tidy_forecasts USING (forecast_id)
WHERE known
GROUP BY lead_weeks
