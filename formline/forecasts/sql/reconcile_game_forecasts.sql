-- uses: keyed_forecasts
WITH views AS (
    SELECT *, least(team_key, opponent_key) AS team_a, greatest(team_key, opponent_key) AS team_b
    FROM keyed_forecasts
    WHERE opponent_key IS NOT NULL AND called_margin IS NOT NULL
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY run_at, team_key, opponent_key, game_date)
)
SELECT
    run_at,
    team_a || '|' || team_b || '|' || game_date AS game_key,
    count(*) AS sides,
    team_a,
    team_b,
    avg(CASE WHEN team_key = team_a THEN pred_team_score ELSE pred_opponent_score END) AS score_a,
    avg(CASE WHEN team_key = team_a THEN pred_opponent_score ELSE pred_team_score END) AS score_b,
    CASE WHEN score_a > score_b THEN team_a WHEN score_b > score_a THEN team_b END AS winner,
    CASE WHEN sides = 2 AND sum(called_win) = 2 THEN 'both_win'
        WHEN sides = 2 AND sum(called_win) = 0 THEN 'both_lose'
        ELSE 'none'
    END AS "conflict"
FROM views
GROUP BY run_at, team_a, team_b, game_date
