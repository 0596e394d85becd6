-- uses: dedup_team_games
SELECT *, team_score - opponent_score AS margin FROM dedup_team_games WHERE margin IS NOT NULL
