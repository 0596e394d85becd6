-- uses: tidy_forecasts, team_spellings
SELECT f.*, coalesce(t.code, f.team) AS team_key, coalesce(o.code, f.opponent) AS opponent_key
FROM tidy_forecasts f
LEFT JOIN team_spellings t ON t.spelling = f.team
LEFT JOIN team_spellings o ON o.spelling = f.opponent
