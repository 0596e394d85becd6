-- uses: predictor_names, predictor_values
WITH profiles AS (
    SELECT
        predictor,
        split,
        avg((input IS NULL)::INTEGER) AS missing,
        avg(input) AS mean,
        stddev_pop(input) AS sd,
        min(input) < max(input) AS varies
    FROM predictor_values
    GROUP BY predictor, split
)
SELECT
    n.predictor,
    train.missing AS train_missing, train.mean AS train_mean, train.sd AS train_sd,
    test.missing AS test_missing, test.mean AS test_mean, test.sd AS test_sd,
    CASE WHEN train.varies THEN (test.mean - train.mean) / train.sd END AS mean_shift
FROM predictor_names n
LEFT JOIN profiles train ON train.predictor = n.predictor AND train.split = 'train'
LEFT JOIN profiles test ON test.predictor = n.predictor AND test.split = 'test'
