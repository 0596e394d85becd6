-- uses: statistic_values, league_means
WITH candidates AS (
    SELECT
        season, kickoff_at, statistic,
        avg(value) OVER (games ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent,
        avg(value) OVER (games ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history
    FROM statistic_values
    WINDOW games AS (PARTITION BY team_key, statistic ORDER BY kickoff_at NULLS LAST, row_id)
)
SELECT
    season,
    CASE WHEN kickoff_at <= TIMESTAMP '2025-11-01' THEN 'past' ELSE 'future' END AS period,
    statistic,
    CASE WHEN recent IS NOT NULL THEN 'recent' WHEN history IS NOT NULL THEN 'history' ELSE 'league'
    END AS origin,
    count(*) AS row_count,
    avg(coalesce(recent, history, league_mean)) AS mean_form
FROM candidates JOIN league_means USING (statistic)
WHERE kickoff_at IS NOT NULL
GROUP BY ALL
