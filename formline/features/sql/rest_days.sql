-- uses: clean_rows, opponent_rows
WITH previous AS (
    SELECT
        row_id, team_key, kickoff_at,
        lag(kickoff_at) OVER (PARTITION BY team_key ORDER BY kickoff_at NULLS LAST, row_id)
            AS prev_game_at
    FROM clean_rows
),
rested AS (
    SELECT
        *,
        CASE WHEN kickoff_at >= prev_game_at
            THEN least(greatest(date_sub('day', prev_game_at, kickoff_at), 3), 21)
        END::INTEGER AS rest_days
    FROM previous
)
SELECT own.*, other.rest_days AS rest_days_opp
FROM rested own
JOIN opponent_rows r ON r.row_id = own.row_id
LEFT JOIN rested other ON other.row_id = r.opponent_row_id
