-- uses: deciding_games
SELECT * EXCLUDE (meetings, w_team_id) FROM deciding_games
