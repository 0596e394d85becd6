-- uses: clean_rows
SELECT row_id, team_key, opponent_key, game_key FROM clean_rows
