-- uses: keyed_scrapes
SELECT * EXCLUDE (update_id, scraped_at, received_at) FROM keyed_scrapes WHERE row_id IS NOT NULL
