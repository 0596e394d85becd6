-- uses: tidy_forecasts, grade_forecasts, statistic_values
WITH predictions AS (
    SELECT forecast_id, replace(name, 'pred_', '') AS statistic, prediction
    FROM tidy_forecasts UNPIVOT INCLUDE NULLS (prediction FOR name IN (COLUMNS('^pred_')))
),
misses AS (
    SELECT run_at, statistic, prediction - value AS miss
    FROM predictions
    JOIN grade_forecasts USING (forecast_id)
    LEFT JOIN statistic_values USING (row_id, statistic)
)
SELECT
    run_at,
    statistic,
    count(miss) AS pairs,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM misses
GROUP BY run_at, statistic
