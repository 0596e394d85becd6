-- uses: keyed_scrapes
SELECT
    a.update_id AS update_id_a,
    b.update_id AS update_id_b,
    a.game_key,
    date_sub('second', a.scraped_at, b.scraped_at) AS gap_seconds,
    a.team_score = b.opponent_score AND a.opponent_score = b.team_score AS scores_agree
FROM keyed_scrapes a
JOIN keyed_scrapes b ON b.game_key = a.game_key AND a.team_key < b.team_key
WHERE a.played AND b.played
    AND b.scraped_at BETWEEN a.scraped_at - INTERVAL 24 HOURS AND a.scraped_at + INTERVAL 24 HOURS
