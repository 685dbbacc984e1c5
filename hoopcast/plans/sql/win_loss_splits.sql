-- uses: scored_sides
WITH sides AS (
    SELECT league, season, team_id, win_flag, count(*) AS games, avg(scored) AS scored,
        avg(allowed) AS allowed, sum(num_ot)::BIGINT AS overtimes
    FROM scored_sides
    GROUP BY ALL
)
SELECT league, season, team_id,
    coalesce(w.games, 0) AS wins, coalesce(w.scored, 0) AS win_points_scored,
    coalesce(w.allowed, 0) AS win_points_allowed, coalesce(w.overtimes, 0) AS win_overtimes,
    coalesce(l.games, 0) AS losses, coalesce(l.scored, 0) AS loss_points_scored,
    coalesce(l.allowed, 0) AS loss_points_allowed, coalesce(l.overtimes, 0) AS loss_overtimes
FROM (FROM sides WHERE win_flag = 1) w
FULL JOIN (FROM sides WHERE win_flag = 0) l USING (league, season, team_id)
