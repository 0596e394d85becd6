-- uses: dated_entries, league_means
WITH own AS (
    SELECT
        *,
        row_number() OVER games AS game,
        coalesce(
            avg(team_score) OVER (games ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
            avg(team_score) OVER (games ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            (SELECT league_mean FROM league_means WHERE statistic = 'team_score')
        ) AS team_score_rolling,
        coalesce(
            avg(opponent_score) OVER (games ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
            avg(opponent_score) OVER (games ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            (SELECT league_mean FROM league_means WHERE statistic = 'opponent_score')
        ) AS opponent_score_rolling,
        CASE WHEN row_number() OVER games > 1
            THEN least(greatest(date_sub('day', lag(kickoff_at) OVER games, kickoff_at), 3), 21)
        END::INTEGER AS rest_days
    FROM dated_entries
    WINDOW games AS (PARTITION BY team_key ORDER BY kickoff_at, row_id NULLS LAST, update_id)
),
sides AS (
    SELECT * FROM own QUALIFY game = max(game) OVER (PARTITION BY game_key, team_key)
)
SELECT
    e.team, e.season, e.week, e.opponent, e.kickoff_at,
    e.team_score_rolling, e.opponent_score_rolling, e.rest_days,
    o.team_score_rolling AS team_score_rolling_opp,
    o.opponent_score_rolling AS opponent_score_rolling_opp,
    o.rest_days AS rest_days_opp
FROM own e
LEFT JOIN sides o ON o.game_key = e.game_key AND o.team_key = e.opponent_key
