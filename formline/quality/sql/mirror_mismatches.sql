-- uses: dedup_team_games
WITH checked AS (
    SELECT
        a.row_id,
        unnest([
            CASE WHEN b.row_id IS NULL THEN 'no_mirror' END,
            CASE WHEN a.kickoff_at <> b.kickoff_at THEN 'kickoff' END,
            CASE WHEN b.row_id IS NOT NULL AND (
                a.home_away IS NULL AND b.home_away = '@'
                OR a.home_away = '@' AND b.home_away IS NULL
                OR a.home_away = 'N' AND b.home_away = 'N'
            ) IS NOT TRUE THEN 'venue' END,
            CASE WHEN a.team_score <> b.opponent_score THEN 'score' END,
            CASE WHEN a.offense_first_downs <> b.defense_first_downs_allowed
                OR a.offense_total_yards <> b.defense_total_yards_allowed
                OR a.offense_passing_yards <> b.defense_passing_yards_allowed
                OR a.offense_rushing_yards <> b.defense_rushing_yards_allowed
                OR a.offense_turnovers <> b.defense_turnovers_forced
            THEN 'box_score' END
        ]) AS problem,
        a.game_key,
        a.team_key,
        b.row_id AS mirror_row_id
    FROM dedup_team_games a
    LEFT JOIN dedup_team_games b ON b.game_key = a.game_key AND b.row_id <> a.row_id
)
SELECT * FROM checked WHERE problem IS NOT NULL
