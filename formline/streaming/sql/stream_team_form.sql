-- uses: dated_entries
WITH games AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY team ORDER BY kickoff_at DESC, row_id DESC NULLS FIRST, update_id DESC
        ) AS games_ago
    FROM dated_entries
    WHERE played
)
SELECT
    team,
    count(*) AS games,
    max(kickoff_at) AS last_kickoff_at,
    coalesce(
        avg(CASE WHEN games_ago <= 3 THEN COLUMNS('_score$|^offense_|^defense_|^expected_') END),
        avg(COLUMNS('_score$|^offense_|^defense_|^expected_'))
    ) AS "\0_form"
FROM games
GROUP BY team
