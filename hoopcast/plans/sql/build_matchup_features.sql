-- uses: matchup_ids, build_team_seasons
WITH pairs AS (
    SELECT unnest(leagues) AS league, id, stage, season, team1_id, team2_id
    FROM submission_template JOIN matchup_ids USING (id)
)
SELECT p.*, a.win_pct - b.win_pct AS win_pct_diff, a.point_diff - b.point_diff AS point_diff_diff,
    a.avg_points_scored - b.avg_points_scored AS avg_points_scored_diff,
    a.avg_points_allowed - b.avg_points_allowed AS avg_points_allowed_diff,
    a.games_played - b.games_played AS games_played_diff,
    a.seed_number - b.seed_number AS seed_number_diff
FROM pairs p
JOIN build_team_seasons a ON a.league = p.league AND a.season = p.season AND a.team_id = team1_id
JOIN build_team_seasons b ON b.league = p.league AND b.season = p.season AND b.team_id = team2_id
