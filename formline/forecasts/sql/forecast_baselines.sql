-- uses: grade_forecasts, tidy_forecasts, features_as_of
WITH games AS (
    SELECT
        g.run_at,
        team_score - opponent_score AS margin,
        called_margin AS forecast,
        CASE WHEN home_away IS NULL THEN 3 WHEN home_away = '@' THEN -3 ELSE 0 END::DOUBLE AS host,
        ((points_for - points_against) - (points_for_opp - points_against_opp)) / 2 AS form
    FROM grade_forecasts g
    JOIN tidy_forecasts USING (forecast_id)
    JOIN features_as_of USING (forecast_id)
    WHERE known AND forecast IS NOT NULL AND form IS NOT NULL
)
SELECT
    run_at,
    method,
    count(*) AS games,
    avg(((expected > 0) = (margin > 0))::INTEGER) AS accuracy,
    avg(abs(expected - margin)) AS margin_mae
FROM games UNPIVOT (expected FOR method IN (forecast, host, form))
GROUP BY run_at, method
