-- uses: predictor_rows, row_splits
-- One row per training or test row and predictor.
SELECT row_id, split, predictor, input
FROM (
    SELECT * FROM predictor_rows
    UNPIVOT INCLUDE NULLS (input FOR predictor IN (COLUMNS(* EXCLUDE (row_id))))
)
JOIN row_splits USING (row_id)
