SELECT (row_number() OVER (ORDER BY row_id))::INTEGER AS position, *
FROM match_rows
ORDER BY row_id
LIMIT 5
