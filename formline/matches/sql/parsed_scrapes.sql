-- Every match row (with a row_id) and distinct update (with an update_id), as numbers and kickoffs.
WITH scrapes AS (
    SELECT * FROM match_rows
    UNION ALL BY NAME
    SELECT DISTINCT * FROM match_updates
),
decimals AS (
    SELECT
        row_id, update_id, scraped_at, received_at, team, opponent, home_away, result,
        regexp_extract(date, '^[[:space:]]*([A-Za-z]+)[[:space:]]+([0-9]{1,2})[[:space:]]*$',
            ['month', 'day']) AS calendar,
        regexp_extract(replace(time, 'ET', ''),
            '^[[:space:]]*([0-9]{1,2}):([0-9]{1,2})([AaPp])[Mm][[:space:]]*$',
            ['hour', 'minute', 'half']) AS clock,
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS('^week$|^season$|_score$|^offense_|^defense_|^expected_'),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS "\0"
    FROM scrapes
),
typed AS (
    SELECT * REPLACE (
        CASE WHEN week = floor(week) THEN try_cast(week AS INTEGER) END AS week,
        CASE WHEN season = floor(season) THEN try_cast(season AS INTEGER) END AS season
    )
    FROM decimals
),
pieces AS (
    SELECT
        * EXCLUDE (calendar, clock),
        season::BIGINT + (calendar.month IN ('January', 'February'))::INTEGER AS y,
        list_position(
            ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
             'september', 'october', 'november', 'december'],
            lower(calendar.month)
        ) AS m,
        try_cast(calendar.day AS INTEGER) AS d,
        try_cast(clock.hour AS INTEGER) AS h,
        try_cast(clock.minute AS INTEGER) AS mi,
        lower(clock.half) = 'p' AS pm
    FROM typed
)
SELECT
    * EXCLUDE (y, m, d, h, mi, pm),
    CASE WHEN y BETWEEN 1678 AND 2261 AND h BETWEEN 1 AND 12 AND mi < 60
        THEN try(make_timestamp(y, m, d, h % 12 + 12 * pm::INTEGER, mi, 0))
    END AS kickoff_at,
    team_score IS NOT NULL AND opponent_score IS NOT NULL AS played,
    team_score - opponent_score AS margin
FROM pieces
