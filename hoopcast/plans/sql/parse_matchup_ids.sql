-- uses: matchup_ids
SELECT id, season IS NOT NULL AS well_formed, season, team1_id, team2_id,
    season || '_' || low_team_id || '_' || high_team_id AS canonical_id,
    contains(id, '_1') AS in_m, contains(id, '_3') AS in_w
FROM submission_template LEFT JOIN matchup_ids USING (id)
