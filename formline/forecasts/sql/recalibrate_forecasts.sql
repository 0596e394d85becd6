-- uses: tidy_forecasts, grade_forecasts, statistic_values
WITH predictions AS (
    SELECT forecast_id, run_at, name, prediction
    FROM tidy_forecasts UNPIVOT INCLUDE NULLS (prediction FOR name IN (COLUMNS('^pred_')))
),
lines AS (
    SELECT
        r.run_at, name,
        regr_slope(value, prediction) AS slope,
        regr_intercept(value, prediction) AS intercept
    FROM predictions p
    JOIN grade_forecasts g USING (forecast_id)
    JOIN statistic_values v ON v.row_id = g.row_id AND 'pred_' || statistic = name
    JOIN (SELECT DISTINCT run_at, cutoff FROM tidy_forecasts) r
        ON p.run_at < r.run_at AND v.kickoff_at <= r.cutoff
    WHERE prediction IS NOT NULL AND value IS NOT NULL
    GROUP BY r.run_at, name
    HAVING count(*) >= 30 AND min(prediction) < max(prediction)
),
corrected AS (
    SELECT forecast_id, name, coalesce(intercept + slope * prediction, prediction) AS prediction
    FROM predictions
    LEFT JOIN lines USING (run_at, name)
)
SELECT *
FROM (SELECT COLUMNS(lambda name: NOT starts_with(name, 'pred_')) FROM forecast_rows)
JOIN (
    FROM corrected PIVOT (first(prediction) FOR name IN (
        'pred_team_score', 'pred_opponent_score',
        'pred_offense_first_downs', 'pred_offense_total_yards', 'pred_offense_passing_yards',
        'pred_offense_rushing_yards', 'pred_offense_turnovers',
        'pred_defense_first_downs_allowed', 'pred_defense_total_yards_allowed',
        'pred_defense_passing_yards_allowed', 'pred_defense_rushing_yards_allowed',
        'pred_defense_turnovers_forced',
        'pred_expected_points_offense', 'pred_expected_points_defense',
        'pred_expected_points_special_teams'
    ))
) USING (forecast_id)
