-- uses: played_games
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY season, team_key ORDER BY kickoff_at, row_id) AS game
    FROM played_games
),
streaks AS (
    SELECT
        *,
        game - coalesce(
            max(game) FILTER (margin <= 0) OVER (PARTITION BY season, team_key ORDER BY game), 0
        ) AS streak
    FROM numbered
),
records AS (
    SELECT
        season,
        team_key,
        count(*) FILTER (margin > 0) AS wins,
        count(*) FILTER (margin < 0) AS losses,
        count(*) FILTER (margin = 0) AS "ties",
        sum(team_score) AS points_for,
        sum(opponent_score) AS points_against,
        (wins + "ties" / 2) / count(*) AS win_share,
        max(streak) AS longest_streak
    FROM streaks
    GROUP BY season, team_key
)
SELECT r.*, avg(o.win_share) AS opponent_win_share
FROM records r
JOIN played_games g ON g.season = r.season AND g.team_key = r.team_key
LEFT JOIN records o ON o.season = g.season AND o.team_key = g.opponent_key
GROUP BY ALL
