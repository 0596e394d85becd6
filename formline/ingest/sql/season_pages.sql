WITH sites AS (
    SELECT DISTINCT array_to_string(string_split(url, '/')[1:3], '/') AS site
    FROM site_pages
    WHERE len(string_split(url, '/')) > 3
),
expected AS (
    SELECT site, season, site || '/years/' || season || '/index.htm' AS url
    FROM (SELECT site, unnest([2021, 2022, 2023, 2024, 2025]) AS season FROM sites)
)
SELECT site, season, url, count(page_id) OVER (PARTITION BY url) AS fetches, page_id, fetched_at
FROM expected LEFT JOIN site_pages USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
