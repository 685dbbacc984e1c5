-- uses: tournament_pairs, build_matchup_features
SELECT DISTINCT ON (p.league, p.id) p.league, p.id, f.id AS feature_id,
    team1_id = high_team_id AS flipped, columns('_diff$')
FROM tournament_pairs p
LEFT JOIN build_matchup_features f ON f.league = p.league AND f.season = p.season
    AND low_team_id = least(team1_id, team2_id) AND high_team_id = greatest(team1_id, team2_id)
ORDER BY f.id
