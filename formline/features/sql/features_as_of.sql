-- uses: keyed_forecasts, played_games
WITH known AS (
    SELECT
        team_key,
        cutoff,
        count(*) AS games,
        max(kickoff_at) AS last_kickoff_at,
        list_avg(list(team_score ORDER BY kickoff_at DESC, row_id DESC)[1:3]) AS points_for,
        list_avg(list(opponent_score ORDER BY kickoff_at DESC, row_id DESC)[1:3]) AS points_against
    FROM played_games
    JOIN (SELECT DISTINCT cutoff FROM keyed_forecasts) ON kickoff_at <= cutoff
    GROUP BY team_key, cutoff
)
SELECT
    forecast_id,
    f.cutoff,
    coalesce(t.games, 0) AS known_games, t.last_kickoff_at, t.points_for, t.points_against,
    coalesce(o.games, 0) AS known_games_opp,
    o.last_kickoff_at AS last_kickoff_at_opp,
    o.points_for AS points_for_opp,
    o.points_against AS points_against_opp
FROM keyed_forecasts f
LEFT JOIN known t ON t.team_key = f.team_key AND t.cutoff = f.cutoff
LEFT JOIN known o ON o.team_key = f.opponent_key AND o.cutoff = f.cutoff
