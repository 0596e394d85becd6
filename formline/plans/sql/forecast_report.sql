-- uses: tidy_forecasts
SELECT run_at, 'score_by_week' AS chart, forecast_id::VARCHAR AS label,
    week::DOUBLE AS x, pred_team_score AS y
FROM tidy_forecasts
WHERE week IS NOT NULL AND pred_team_score IS NOT NULL
UNION ALL
SELECT run_at, 'last_week_scores', forecast_id::VARCHAR, pred_team_score, pred_opponent_score
FROM tidy_forecasts
QUALIFY week = max(week) OVER (PARTITION BY run_at) AND called_margin IS NOT NULL
UNION ALL
SELECT run_at, 'avg_score_by_team', team,
    row_number() OVER (PARTITION BY run_at ORDER BY avg(pred_team_score) DESC NULLS LAST, team),
    avg(pred_team_score)
FROM tidy_forecasts
GROUP BY run_at, team
UNION ALL
SELECT run_at, 'wins_by_team', team,
    row_number() OVER (PARTITION BY run_at ORDER BY sum(called_win) DESC, team),
    sum(called_win)
FROM tidy_forecasts
GROUP BY run_at, team
UNION ALL
SELECT run_at, 'win_rate_by_week', week::VARCHAR, week, avg(called_win)
FROM tidy_forecasts
WHERE week IS NOT NULL
GROUP BY run_at, week
