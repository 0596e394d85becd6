-- The statistics in table order.
SELECT unnest([
    'team_score', 'opponent_score',
    'offense_first_downs', 'offense_total_yards', 'offense_passing_yards',
    'offense_rushing_yards', 'offense_turnovers',
    'defense_first_downs_allowed', 'defense_total_yards_allowed', 'defense_passing_yards_allowed',
    'defense_rushing_yards_allowed', 'defense_turnovers_forced',
    'expected_points_offense', 'expected_points_defense', 'expected_points_special_teams'
]) AS statistic
