-- uses: parsed_scrapes, tidy_forecasts
WITH results AS (
    SELECT team, opponent, kickoff_at::DATE AS game_date, margin
    FROM parsed_scrapes
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY team, opponent, game_date ORDER BY scraped_at DESC, update_id DESC
    ) = 1
)
SELECT
    run_at,
    week,
    count(*) AS known_rows,
    count(*) FILTER (called_win = (margin > 0)::INTEGER) AS correct_rows,
    correct_rows / known_rows AS accuracy
FROM tidy_forecasts JOIN results USING (team, opponent, game_date)
WHERE margin IS NOT NULL
GROUP BY run_at, week
