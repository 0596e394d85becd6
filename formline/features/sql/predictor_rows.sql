-- uses: category_codes, kickoff_times, prior_form, opponent_form, rest_days
-- Each match row's predictors in model order.
SELECT
    row_id, home_away_code, opp_code, day_code, "hour",
    COLUMNS('_rolling$'), COLUMNS('_rolling_opp$'), rest_days, rest_days_opp
FROM category_codes
JOIN kickoff_times USING (row_id)
JOIN prior_form USING (row_id)
JOIN opponent_form USING (row_id)
JOIN rest_days USING (row_id)
