-- uses: predictor_names, statistic_names, predictor_values, statistic_values
WITH measured AS (
    SELECT
        predictor,
        statistic,
        count(*) AS pairs,
        CASE WHEN min(input) < max(input) AND min(value) < max(value)
            THEN corr(input, value)
        END AS correlation
    FROM predictor_values JOIN statistic_values USING (row_id)
    WHERE split = 'train' AND input IS NOT NULL
    GROUP BY predictor, statistic
),
wanted AS (
    SELECT predictor, unnest((SELECT list(statistic) FROM statistic_names)) AS statistic
    FROM predictor_names
)
SELECT predictor, statistic, coalesce(pairs, 0) AS pairs, correlation
FROM wanted LEFT JOIN measured USING (predictor, statistic)
