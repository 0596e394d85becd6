-- uses: clean_rows
SELECT
    game_key,
    team_key,
    count(*) AS copies,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id,
    count(DISTINCT row(kickoff_at, *COLUMNS('_score$|^offense_|^defense_|^expected_'))) > 1
        AS conflicting,
    (SELECT count(*) FROM clean_rows o WHERE o.game_key = r.game_key AND o.opponent_key = r.team_key)
        AS lookups
FROM clean_rows r
WHERE game_key IS NOT NULL
GROUP BY game_key, team_key
HAVING count(*) > 1
