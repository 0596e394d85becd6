-- uses: clean_rows, dedup_team_games
-- Each match row with the kept row of its opponent in the same game.
SELECT r.row_id, r.game_key, o.row_id AS opponent_row_id
FROM clean_rows r
LEFT JOIN dedup_team_games o ON o.game_key = r.game_key AND o.team_key = r.opponent_key
