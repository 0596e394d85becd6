-- uses: entry_scrapes
WITH cells AS (
    SELECT entry, step, name, cell
    FROM (SELECT *, [team, season, week, opponent] AS entry FROM entry_scrapes WHERE steps > 1)
    UNPIVOT INCLUDE NULLS (
        cell FOR name IN (COLUMNS(* EXCLUDE (row_id, update_id, scraped_at, texts, step, steps, entry)))
    )
),
changed_cells AS (
    SELECT *, list_position((SELECT list(column_name) FROM (DESCRIBE match_rows)), name) AS place
    FROM cells
    QUALIFY step > 1 AND cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY entry, name ORDER BY step)
),
changes AS (
    SELECT entry, step, list(name ORDER BY place) AS names FROM changed_cells GROUP BY entry, step
)
SELECT
    team, season, week, opponent,
    (row_number() OVER versions)::INTEGER AS version,
    update_id,
    scraped_at AS valid_from,
    lead(scraped_at) OVER versions AS valid_to,
    coalesce(names, []) AS changed_columns,
    team_score, opponent_score
FROM entry_scrapes s
LEFT JOIN changes c
    ON c.entry IS NOT DISTINCT FROM [team, season, week, opponent] AND c.step = s.step
WHERE (steps > 1 OR update_id IS NOT NULL) AND (s.step = 1 OR names IS NOT NULL)
WINDOW versions AS (PARTITION BY team, season, week, opponent ORDER BY s.step)
