-- uses: missing_tokens
SELECT
    row_id,
    CASE WHEN NOT list_contains(tokens, COLUMNS(* EXCLUDE (row_id, tokens)))
        THEN COLUMNS(* EXCLUDE (row_id, tokens))
    END AS "\0"
FROM (SELECT *, (SELECT list(token) FROM missing_tokens) AS tokens FROM match_rows)
