SELECT DISTINCT league, season || '_' || a.team_id || '_' || b.team_id AS id, season,
    a.team_id AS low_team_id, b.team_id AS high_team_id
FROM tourney_seeds a JOIN tourney_seeds b USING (league, season, tourney_id)
WHERE a.team_id < b.team_id
