-- uses: dedup_team_games
SELECT
    game_key,
    count(*) OVER (PARTITION BY game_key) AS sides,
    season, week, kickoff_at,
    least(team_key, opponent_key) AS team_a,
    greatest(team_key, opponent_key) AS team_b,
    CASE WHEN team_key = team_a THEN team_score ELSE opponent_score END AS score_a,
    CASE WHEN team_key = team_a THEN opponent_score ELSE team_score END AS score_b,
    CASE WHEN home_away IS NULL THEN team_key WHEN home_away = '@' THEN opponent_key END AS home_team,
    CASE WHEN score_a > score_b THEN team_a WHEN score_b > score_a THEN team_b END AS winner
FROM dedup_team_games
QUALIFY row_number() OVER (
    PARTITION BY game_key ORDER BY team_score IS NULL OR opponent_score IS NULL, team_key
) = 1
