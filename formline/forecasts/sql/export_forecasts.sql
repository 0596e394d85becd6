-- uses: tidy_forecasts
SELECT
    forecast_id,
    run_at,
    row_number() OVER (
        PARTITION BY run_at ORDER BY season, week NULLS LAST, kickoff_at, team, forecast_id
    ) AS position,
    season,
    week,
    strftime(kickoff_at, '%a') AS "day",
    kickoff_at,
    CASE called_win WHEN 1 THEN 'W' ELSE 'L' END AS pred_result,
    team, opponent, home_away, COLUMNS('^pred_')
FROM tidy_forecasts
