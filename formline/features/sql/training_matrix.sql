-- uses: row_splits, predictor_rows, clean_rows
SELECT row_id, split, predictors, targets
FROM row_splits
JOIN (
    SELECT row_id, list_value(*COLUMNS(* EXCLUDE (row_id))) AS predictors FROM predictor_rows
) USING (row_id)
JOIN (
    SELECT row_id, list_value(*COLUMNS('_score$|^offense_|^defense_|^expected_')) AS targets
    FROM clean_rows
) USING (row_id)
