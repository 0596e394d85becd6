-- uses: statistic_names
SELECT unnest(['home_away_code', 'opp_code', 'day_code', 'hour', 'rest_days', 'rest_days_opp'])
    AS predictor
UNION ALL
SELECT unnest([statistic || '_rolling', statistic || '_rolling_opp']) FROM statistic_names
