-- uses: dedup_team_games, played_games
WITH orphans AS (
    SELECT * FROM played_games
    WHERE game_key IN (SELECT game_key FROM dedup_team_games GROUP BY game_key HAVING count(*) = 1)
),
ballots AS (
    SELECT a.opponent_key AS alias, b.team_key AS code, count(*) AS votes
    FROM orphans a
    JOIN orphans b ON b.row_id <> a.row_id
        AND b.kickoff_at = a.kickoff_at AND b.opponent_key = a.team_key
        AND b.team_score = a.opponent_score AND b.opponent_score = a.team_score
    GROUP BY ALL
)
SELECT alias, code, votes, (sum(votes) OVER (PARTITION BY alias))::BIGINT AS total_votes
FROM ballots
QUALIFY row_number() OVER (PARTITION BY alias ORDER BY votes DESC, code) = 1
