-- uses: clean_rows
WITH RECURSIVE teams AS (
    SELECT DISTINCT team_key FROM clean_rows WHERE team_key <> 'GUEST'
),
meetings AS (
    SELECT team_key AS one, opponent_key AS other FROM clean_rows
    WHERE team_key IN (SELECT * FROM teams) AND opponent_key IN (SELECT * FROM teams)
),
links AS (
    SELECT one, other FROM meetings UNION SELECT other, one FROM meetings
),
reached AS (
    SELECT team_key, team_key AS other FROM teams
    UNION
    SELECT team_key, links.other FROM reached JOIN links ON links.one = reached.other
),
members AS (
    SELECT team_key, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY team_key
),
means AS (
    SELECT group_key, avg(team_score) AS group_mean_score
    FROM members JOIN clean_rows USING (team_key)
    WHERE kickoff_at <= TIMESTAMP '2025-11-01'
    GROUP BY group_key
)
SELECT team_key, group_key, group_size, group_mean_score FROM members LEFT JOIN means USING (group_key)
