-- uses: statistic_cells
WITH past AS (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY row_id) AS gaps
    FROM statistic_cells
    WHERE kickoff_at <= TIMESTAMP '2025-11-01'
)
SELECT
    season,
    statistic,
    count(value) AS present,
    count(*) FILTER (value IS NULL AND NOT is_junk) AS blank,
    count(*) FILTER (is_junk) AS junk,
    count(*) FILTER (value IS NULL AND gaps = 1) AS sole_gap,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM past
GROUP BY season, statistic
