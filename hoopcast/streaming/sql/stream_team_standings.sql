-- uses: scored_sides
SELECT league, season, team_id, count(*) FILTER (win_flag = 1) AS wins,
    count(*) FILTER (win_flag = 0) AS losses, avg(win_flag) AS win_pct,
    avg(scored) AS avg_points_scored, avg(allowed) AS avg_points_allowed,
    max(loaded_at) AS updated_at
FROM scored_sides
GROUP BY ALL
