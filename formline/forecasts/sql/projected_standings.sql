-- uses: keyed_forecasts, played_games
WITH newest AS (
    SELECT * FROM keyed_forecasts
    QUALIFY run_at = max(run_at) OVER (PARTITION BY season)
        AND forecast_id
            = max(forecast_id) OVER (PARTITION BY season, run_at, team, opponent, game_date)
),
to_come AS (
    SELECT season, team_key, cutoff, count(*) AS games_left, sum(called_win)::BIGINT AS pred_wins
    FROM newest
    GROUP BY season, team_key, cutoff
),
totals AS (
    SELECT
        c.season,
        c.team_key,
        coalesce(n.name, c.team_key) AS team_name,
        count(g.margin) AS games_played,
        count(*) FILTER (g.margin > 0) AS wins,
        games_left,
        pred_wins
    FROM to_come c
    LEFT JOIN team_names n ON n.code = c.team_key
    LEFT JOIN played_games g
        ON g.season = c.season AND g.team_key = c.team_key AND g.kickoff_at <= c.cutoff
    GROUP BY ALL
)
SELECT
    *,
    wins + pred_wins AS projected_wins,
    row_number() OVER (PARTITION BY season ORDER BY wins + pred_wins DESC, team_key) AS position
FROM totals
