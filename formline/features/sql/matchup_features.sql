-- uses: clean_rows, typed_matches, predictor_rows
SELECT
    row_id, c.season, c.week, c.kickoff_at, c.team_key, c.opponent_key, c.game_key,
    t.* EXCLUDE (row_id, team, season, week, played),
    p.* EXCLUDE (row_id)
FROM clean_rows c
JOIN typed_matches t USING (row_id)
JOIN predictor_rows p USING (row_id)
