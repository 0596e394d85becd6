-- uses: statistic_values
-- The match rows that are trained on or forecast.
SELECT row_id, CASE WHEN kickoff_at <= TIMESTAMP '2025-11-01' THEN 'train' ELSE 'test' END AS split
FROM statistic_values
GROUP BY row_id, kickoff_at
HAVING kickoff_at > TIMESTAMP '2025-11-01' OR kickoff_at IS NOT NULL AND count(value) = count(*)
