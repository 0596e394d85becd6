-- uses: clean_rows
SELECT
    row_id,
    kickoff_at,
    (isodow(kickoff_at) - 1)::INTEGER AS day_code,
    hour(kickoff_at)::INTEGER AS "hour"
FROM clean_rows
