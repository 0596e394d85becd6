-- uses: parsed_scrapes
WITH arrivals AS (
    SELECT
        team, opponent, kickoff_at::DATE AS game_date, played,
        list_count(list_value(*COLUMNS('_score$|^offense_|^defense_|^expected_'))) AS numbers,
        trunc(epoch(timezone('America/New_York', timezone('UTC', received_at)) - kickoff_at))
            / 3600 AS waited
    FROM parsed_scrapes
    WHERE update_id IS NOT NULL AND kickoff_at > TIMESTAMP '2025-11-01'
),
sides AS (
    SELECT
        game_date,
        min(waited) FILTER (played) AS to_score,
        min(waited) FILTER (numbers = 15) AS to_box_score
    FROM arrivals
    GROUP BY team, opponent, game_date
)
SELECT
    game_date,
    count(*) AS sides,
    count(to_score) AS with_score,
    count(to_box_score) AS with_box_score,
    avg(to_score) AS mean_hours_to_score,
    max(to_score) AS max_hours_to_score,
    avg(to_box_score) AS mean_hours_to_box_score
FROM sides
GROUP BY game_date
