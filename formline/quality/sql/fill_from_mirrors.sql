-- uses: dedup_team_games, statistic_names, statistic_values
WITH columns AS (
    SELECT
        unnest(names) AS statistic,
        generate_subscripts(names, 1) AS place,
        unnest(list_select(names, [2, 1, 8, 9, 10, 11, 12, 3, 4, 5, 6, 7])) AS counterpart
    FROM (SELECT list(statistic) AS names FROM statistic_names)
),
cells AS (
    SELECT
        a.row_id, a.game_key, a.team_key, c.statistic, place,
        coalesce(own.value, other.value) AS value,
        own.value IS NULL AND other.value IS NOT NULL AS is_filled
    FROM dedup_team_games a
    JOIN dedup_team_games b ON b.game_key = a.game_key AND b.row_id <> a.row_id
    JOIN statistic_values own ON own.row_id = a.row_id
    JOIN columns c ON c.statistic = own.statistic
    LEFT JOIN statistic_values other ON other.row_id = b.row_id AND other.statistic = counterpart
),
repaired AS (
    SELECT
        row_id, game_key, team_key,
        list(statistic ORDER BY place) FILTER (is_filled) AS filled,
        count(value) = count(*) AS complete,
        list(value ORDER BY place) AS v
    FROM cells
    GROUP BY row_id, game_key, team_key
    HAVING bool_or(is_filled)
)
SELECT
    * EXCLUDE (v),
    v[1] AS team_score, v[2] AS opponent_score,
    v[3] AS offense_first_downs, v[4] AS offense_total_yards, v[5] AS offense_passing_yards,
    v[6] AS offense_rushing_yards, v[7] AS offense_turnovers,
    v[8] AS defense_first_downs_allowed, v[9] AS defense_total_yards_allowed,
    v[10] AS defense_passing_yards_allowed, v[11] AS defense_rushing_yards_allowed,
    v[12] AS defense_turnovers_forced,
    v[13] AS expected_points_offense, v[14] AS expected_points_defense,
    v[15] AS expected_points_special_teams
FROM repaired
