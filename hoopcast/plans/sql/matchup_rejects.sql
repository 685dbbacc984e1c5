-- uses: parse_matchup_ids, build_matchup_features, build_team_seasons
WITH missing AS (
    SELECT *, if(in_m, 'M', 'W') AS league
    FROM submission_template JOIN parse_matchup_ids USING (id)
    ANTI JOIN build_matchup_features USING (id)
)
SELECT id, stage,
    CASE WHEN NOT well_formed THEN 'malformed'
        WHEN NOT in_m AND NOT in_w THEN 'no_league'
        WHEN in_m AND in_w THEN 'mixed_league'
        WHEN a.team_id IS NULL AND b.team_id IS NULL THEN 'no_stats_both'
        WHEN a.team_id IS NULL THEN 'no_stats_team1'
        ELSE 'no_stats_team2' END AS reason
FROM missing m
LEFT JOIN build_team_seasons a
    ON a.league = m.league AND a.season = m.season AND a.team_id = team1_id
LEFT JOIN build_team_seasons b
    ON b.league = m.league AND b.season = m.season AND b.team_id = team2_id
