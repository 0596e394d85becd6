-- uses: parsed_scrapes, team_spellings
SELECT
    s.*,
    coalesce(t.code, s.team) AS team_key,
    coalesce(o.code, s.opponent) AS opponent_key,
    CASE WHEN team_key <= opponent_key
        THEN team_key || '|' || opponent_key
        ELSE opponent_key || '|' || team_key
    END || '|' || strftime(kickoff_at, '%Y-%m-%d') AS game_key
FROM parsed_scrapes s
LEFT JOIN team_spellings t ON t.spelling = s.team
LEFT JOIN team_spellings o ON o.spelling = s.opponent
