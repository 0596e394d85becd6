-- uses: played_games
WITH games AS (
    SELECT
        row_id, g.season, team_key, margin, record,
        CASE WHEN regexp_full_match(record, '[0-9]{1,9}(-[0-9]{1,9}){1,2}')
            THEN list_resize(string_split(record, '-')::BIGINT[], 3, 0)
        END AS printed
    FROM played_games g JOIN match_rows USING (row_id)
),
claims AS (
    SELECT season, team_key, record, printed FROM games
    WHERE printed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season, team_key ORDER BY list_sum(printed) DESC, row_id DESC
    ) = 1
)
SELECT
    season,
    team_key,
    claims.record,
    count(*) FILTER (margin > 0) AS wins,
    count(*) FILTER (margin < 0) AS losses,
    count(*) FILTER (margin = 0) AS "ties",
    (list_sum(claims.printed) - count(*))::BIGINT AS missing_games
FROM games JOIN claims USING (season, team_key)
GROUP BY season, team_key, claims.record, claims.printed
HAVING claims.printed <> [wins, losses, "ties"]
