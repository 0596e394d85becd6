-- uses: entry_scrapes
SELECT
    first_value(row_id) OVER entry AS row_id,
    update_id,
    CASE WHEN first_value(row_id) OVER entry IS NULL THEN 'inserted'
        WHEN first_value(texts) OVER entry IS DISTINCT FROM texts THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    * EXCLUDE (row_id, update_id, scraped_at, texts, step, steps)
FROM entry_scrapes
WINDOW entry AS (PARTITION BY team, season, week, opponent ORDER BY step)
QUALIFY step = steps
