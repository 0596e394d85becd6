-- uses: clean_rows
-- One row per match row and statistic.
SELECT row_id, season, team_key, kickoff_at, statistic, value
FROM clean_rows
UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS('_score$|^offense_|^defense_|^expected_')))
