-- uses: entry_scrapes
SELECT
    update_id,
    scraped_at,
    count(update_id) OVER entry AS updates,
    count(row_id) OVER entry = 0 AS inserted,
    * EXCLUDE (row_id, update_id, scraped_at, texts, step, steps)
FROM entry_scrapes
WINDOW entry AS (PARTITION BY team, season, week, opponent)
QUALIFY step = steps AND update_id IS NOT NULL
