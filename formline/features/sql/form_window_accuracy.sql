-- uses: statistic_names, statistic_values
WITH wanted AS (
    SELECT statistic, unnest([0, 1, 3, 5, 8, 16]) AS window_rows FROM statistic_names
),
misses AS (
    SELECT
        statistic, window_rows, kickoff_at,
        value - avg(value) OVER (
            PARTITION BY team_key, statistic, window_rows
            ORDER BY kickoff_at NULLS LAST, row_id
            ROWS BETWEEN coalesce(nullif(window_rows, 0), (SELECT count(*) FROM match_rows)) PRECEDING
                AND 1 PRECEDING
        ) AS miss
    FROM wanted LEFT JOIN statistic_values USING (statistic)
)
SELECT
    statistic,
    window_rows,
    count(miss) FILTER (kickoff_at IS NOT NULL) AS pairs,
    avg(abs(miss)) FILTER (kickoff_at IS NOT NULL) AS mae,
    sqrt(avg(miss * miss) FILTER (kickoff_at IS NOT NULL)) AS rmse
FROM misses
GROUP BY statistic, window_rows
