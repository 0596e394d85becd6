-- uses: clean_rows
SELECT
    game_key, team_key, row_id,
    count(*) OVER (PARTITION BY game_key, team_key) AS copies,
    opponent_key, kickoff_at, season, week, home_away,
    COLUMNS('_score$|^offense_|^defense_|^expected_')
FROM clean_rows
WHERE game_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_key, team_key ORDER BY kickoff_at DESC, row_id DESC) = 1
