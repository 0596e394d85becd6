-- Each entry's starting row and its distinct updates, numbered by `step` in scrape order.
WITH scrapes AS (
    SELECT * FROM match_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY team, season, week, opponent)
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) FROM match_updates
)
SELECT
    *,
    list_value(*COLUMNS(* EXCLUDE (row_id, update_id, scraped_at))) AS texts,
    row_number() OVER (entry ORDER BY scraped_at NULLS FIRST, update_id) AS step,
    count(*) OVER entry AS steps
FROM scrapes
WINDOW entry AS (PARTITION BY team, season, week, opponent)
