-- uses: tidy_forecasts, statistic_values
WITH labelled AS (
    SELECT kickoff_at, count(value) = count(*) AS complete
    FROM statistic_values
    GROUP BY row_id, kickoff_at
)
SELECT
    run_at,
    cutoff,
    (SELECT count(*) FROM labelled m WHERE m.kickoff_at <= cutoff AND complete) AS train_rows,
    (SELECT count(*) FROM labelled m WHERE m.kickoff_at <= cutoff AND NOT complete) AS unlabelled_rows,
    (SELECT count(*) FROM labelled m WHERE m.kickoff_at > cutoff) AS test_rows,
    (SELECT count(*) FROM labelled m WHERE m.kickoff_at IS NULL) AS undated_rows,
    count(*) AS forecasts,
    max(week) AS max_week
FROM tidy_forecasts
GROUP BY run_at, cutoff
