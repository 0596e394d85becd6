-- uses: statistic_values, missing_tokens
-- Each statistic's number, and whether its text is junk: neither a number nor a missing value.
WITH texts AS (
    SELECT row_id, statistic, cell
    FROM match_rows
    UNPIVOT INCLUDE NULLS (cell FOR statistic IN (COLUMNS('_score$|^offense_|^defense_|^expected_')))
)
SELECT
    statistic_values.*,
    value IS NULL AND cell IS NOT NULL AND cell NOT IN (SELECT token FROM missing_tokens) AS is_junk
FROM statistic_values JOIN texts USING (row_id, statistic)
