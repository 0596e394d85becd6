-- uses: grade_forecasts
SELECT
    run_at,
    count(*) AS forecasts,
    count(*) FILTER (known) AS known_rows,
    avg((pred_win = actual_win)::INTEGER) AS accuracy_all,
    avg(correct::INTEGER) AS accuracy_known
FROM grade_forecasts
GROUP BY run_at
