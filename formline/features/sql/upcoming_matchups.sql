-- uses: matchup_features
SELECT
    row_id, game_key, f.season, f.week, kickoff_at,
    coalesce(t.name, m.team) AS team_name,
    coalesce(o.name, m.opponent) AS opponent_name,
    team_score_rolling, opponent_score_rolling, rest_days,
    team_score_rolling_opp, opponent_score_rolling_opp, rest_days_opp
FROM matchup_features f
JOIN match_rows m USING (row_id)
LEFT JOIN team_names t ON t.code = m.team
LEFT JOIN team_names o ON o.code = m.opponent
WHERE kickoff_at > TIMESTAMP '2025-11-01'
