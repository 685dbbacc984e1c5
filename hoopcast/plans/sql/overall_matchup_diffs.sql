-- uses: parse_matchup_ids, team_overall_stats
SELECT id, a.win_pct - b.win_pct AS win_pct_diff,
    a.avg_points_scored - b.avg_points_scored AS avg_points_scored_diff,
    a.avg_points_allowed - b.avg_points_allowed AS avg_points_allowed_diff
FROM parse_matchup_ids
JOIN team_overall_stats a ON a.team_id = team1_id
JOIN team_overall_stats b ON b.team_id = team2_id
