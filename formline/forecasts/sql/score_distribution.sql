-- uses: tidy_forecasts
WITH bars AS (
    SELECT run_at, week, floor(pred_team_score)::BIGINT AS points, count(*) AS forecasts
    FROM tidy_forecasts
    WHERE week IS NOT NULL AND pred_team_score IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    forecasts / sum(forecasts) OVER run_week AS "share",
    sum(forecasts) OVER (run_week ORDER BY points) / sum(forecasts) OVER run_week AS cumulative_share
FROM bars
WINDOW run_week AS (PARTITION BY run_at, week)
