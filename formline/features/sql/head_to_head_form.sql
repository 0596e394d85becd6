-- uses: dedup_team_games, played_games
SELECT
    g.row_id, g.team_key, g.opponent_key, g.kickoff_at,
    count(e.margin) AS meetings,
    count(*) FILTER (e.margin > 0) AS wins,
    avg(e.margin) AS mean_margin,
    list_avg(list(e.margin ORDER BY e.kickoff_at DESC)[1:3]) AS recent_margin,
    max(e.kickoff_at) AS last_met_at
FROM dedup_team_games g
LEFT JOIN played_games e
    ON e.team_key = g.team_key AND e.opponent_key = g.opponent_key AND e.kickoff_at < g.kickoff_at
GROUP BY g.row_id, g.team_key, g.opponent_key, g.kickoff_at
