-- uses: deciding_games
SELECT * EXCLUDE (deciding_row_no, w_team_id) FROM deciding_games
