-- uses: scored_sides, team_seeds
WITH stats AS (
    SELECT league, season, team_id, count(*) FILTER (win_flag = 1) AS wins,
        count(*) FILTER (win_flag = 0) AS losses, count(*) AS games_played,
        avg(win_flag) AS win_pct,
        avg(scored) AS avg_points_scored, avg(allowed) AS avg_points_allowed,
        avg(scored) - avg(allowed) AS point_diff
    FROM scored_sides SEMI JOIN teams USING (league, team_id)
    GROUP BY ALL
)
SELECT * FROM stats LEFT JOIN team_seeds USING (league, season, team_id)
