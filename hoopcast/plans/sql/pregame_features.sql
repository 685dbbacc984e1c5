-- uses: scored_sides
WITH sides AS (
    SELECT row_no, league, season, day_num, team_id, win_flag, count(*) OVER history AS games,
        avg(win_flag) OVER history AS win_pct, avg(scored - allowed) OVER history AS point_diff,
        coalesce(sum(2 * win_flag - 1) OVER history, 0)::BIGINT AS momentum
    FROM scored_sides
    WHERE day_num IS NOT NULL AND team_id <> opponent_id
    WINDOW history AS (PARTITION BY league, season, team_id ORDER BY day_num::BIGINT
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_no, a.league, a.season, a.day_num, a.team_id AS team1_id, b.team_id AS team2_id,
    a.win_flag AS result, a.games AS team1_games, b.games AS team2_games,
    a.win_pct - b.win_pct AS win_pct_diff, a.point_diff - b.point_diff AS point_diff_diff,
    a.momentum - b.momentum AS momentum_diff
FROM sides a JOIN sides b USING (row_no)
WHERE a.team_id < b.team_id
