-- uses: clean_rows, statistic_cells
WITH broken AS (
    SELECT row_id, 'bad_number' AS rule FROM statistic_cells WHERE is_junk
    UNION
    SELECT row_id, 'bad_season' FROM clean_rows WHERE season IS NULL
    UNION
    SELECT row_id, 'bad_kickoff' FROM clean_rows JOIN match_rows m USING (row_id)
    WHERE kickoff_at IS NULL
        AND m.opponent IS DISTINCT FROM 'Bye Week' AND m.date IS DISTINCT FROM 'Playoffs'
    UNION
    SELECT row_id, 'missing_score' FROM clean_rows
    WHERE kickoff_at <= TIMESTAMP '2025-11-01' AND NOT played
    UNION
    SELECT row_id, 'negative_count' FROM statistic_cells
    WHERE value < 0 AND regexp_matches(statistic, 'score|first_downs|turnovers')
    UNION
    SELECT row_id, 'result_mismatch' FROM clean_rows
    WHERE played
        AND result IS DISTINCT FROM CASE WHEN margin > 0 THEN 'W' WHEN margin < 0 THEN 'L' ELSE 'T' END
    UNION
    SELECT row_id, 'yards_mismatch' FROM clean_rows
    WHERE abs(offense_total_yards - (offense_passing_yards + offense_rushing_yards)) > 0.001
        OR abs(defense_total_yards_allowed
            - (defense_passing_yards_allowed + defense_rushing_yards_allowed)) > 0.001
)
SELECT row_id, rule, team, season FROM broken JOIN match_rows USING (row_id)
