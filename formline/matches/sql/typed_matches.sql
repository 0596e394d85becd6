-- uses: clean_rows
SELECT
    row_id, team, season, week,
    (result IS NOT DISTINCT FROM 'W')::INTEGER AS target,
    played,
    COLUMNS('_score$|^offense_|^defense_|^expected_')
FROM clean_rows
