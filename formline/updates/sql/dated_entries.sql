-- uses: upsert_matches, keyed_scrapes
-- The dated entries after all updates, as numbers and keys. Season and week stay text.
SELECT s.* REPLACE (e.row_id AS row_id, e.season AS season, e.week AS week)
FROM upsert_matches e
JOIN keyed_scrapes s ON s.update_id IS NOT DISTINCT FROM e.update_id
    AND s.row_id IS NOT DISTINCT FROM CASE WHEN e.update_id IS NULL THEN e.row_id END
WHERE kickoff_at IS NOT NULL
