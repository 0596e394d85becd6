-- uses: parsed_scrapes
WITH updates AS (
    SELECT *, list_count(list_value(*COLUMNS('_score$|^offense_|^defense_|^expected_'))) AS numbers
    FROM parsed_scrapes
    WHERE update_id IS NOT NULL
)
SELECT
    date_trunc('hour', scraped_at) AS window_start,
    count(*) AS updates,
    count(*) FILTER (received_at > scraped_at + INTERVAL 1 HOUR) AS late_updates,
    count(*) FILTER (kickoff_at IS NULL) AS undated_updates,
    count(*) FILTER (played) AS played_updates,
    count(*) FILTER (played AND numbers < 15) AS incomplete_updates
FROM updates
GROUP BY window_start
