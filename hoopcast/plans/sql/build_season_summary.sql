-- uses: scored_sides
SELECT league, season, team_id, count(*) AS games, avg(win_flag) AS win_pct,
    avg(scored) AS avg_points_scored, avg(allowed) AS avg_points_allowed,
    coalesce(sum(num_ot), 0) / count(*) AS ot_rate
FROM scored_sides
GROUP BY ALL
