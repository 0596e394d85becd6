-- uses: clean_rows
SELECT
    row_id,
    team_key,
    kickoff_at,
    coalesce(
        avg(COLUMNS('_score$|^offense_|^defense_|^expected_'))
            OVER (games ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        avg(COLUMNS('_score$|^offense_|^defense_|^expected_'))
            OVER (games ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        avg(CASE WHEN kickoff_at <= TIMESTAMP '2025-11-01'
            THEN COLUMNS('_score$|^offense_|^defense_|^expected_') END) OVER (),
        0
    ) AS "\0_rolling"
FROM clean_rows
WINDOW games AS (PARTITION BY team_key ORDER BY kickoff_at NULLS LAST, row_id)
