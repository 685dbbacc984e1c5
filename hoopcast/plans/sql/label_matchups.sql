-- uses: build_matchup_features, deciding_games
SELECT f.* EXCLUDE (stage), (w_team_id = team1_id)::INT AS result
FROM build_matchup_features f
LEFT JOIN deciding_games g ON g.league = f.league AND g.season = f.season
    AND low_team_id = least(team1_id, team2_id) AND high_team_id = greatest(team1_id, team2_id)
