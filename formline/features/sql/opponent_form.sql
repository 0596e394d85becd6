-- uses: opponent_rows, prior_form
SELECT r.*, COLUMNS('_rolling$') AS "\0_opp"
FROM opponent_rows r
LEFT JOIN prior_form f ON f.row_id = r.opponent_row_id
