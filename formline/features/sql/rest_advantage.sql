-- uses: clean_rows, rest_days
WITH games AS (
    SELECT
        rest_days - rest_days_opp AS rest_gap,
        CASE WHEN home_away IS NULL THEN 'home' WHEN home_away = '@' THEN 'away'
            WHEN home_away = 'N' THEN 'neutral' ELSE 'other'
        END AS venue,
        margin
    FROM clean_rows JOIN rest_days USING (row_id)
    WHERE played AND rest_gap IS NOT NULL
)
SELECT
    rest_gap,
    venue,
    count(*) AS row_count,
    avg((margin > 0)::INTEGER) AS win_rate,
    avg(margin) AS mean_margin
FROM games
GROUP BY CUBE (rest_gap, venue)
HAVING count(*) > 0
