-- uses: clean_rows
SELECT
    row_id,
    CASE WHEN home_away IS NULL THEN -1
        ELSE dense_rank() OVER (ORDER BY home_away NULLS LAST) - 1
    END::INTEGER AS home_away_code,
    CASE WHEN opponent_key IS NULL THEN -1
        ELSE dense_rank() OVER (ORDER BY opponent_key NULLS LAST) - 1
    END::INTEGER AS opp_code
FROM clean_rows
