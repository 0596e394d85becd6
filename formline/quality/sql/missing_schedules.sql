-- uses: clean_rows, dedup_team_games
SELECT
    season,
    opponent_key AS team_key,
    count(*) AS games,
    min(kickoff_at) AS first_kickoff_at,
    max(kickoff_at) AS last_kickoff_at
FROM dedup_team_games g
WHERE opponent_key IN (SELECT code FROM team_names UNION SELECT team_key FROM clean_rows)
    AND NOT EXISTS (FROM clean_rows r WHERE r.season = g.season AND r.team_key = g.opponent_key)
GROUP BY season, opponent_key
