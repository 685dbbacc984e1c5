-- uses: game_sides
SELECT row_no, win_flag, league, season, team_id, day_num, count(*) OVER so_far AS cumulative_games,
    (sum(win_flag) OVER so_far)::BIGINT AS cumulative_wins,
    (sum(if(win_flag = 1, 1, -1)) OVER so_far)::BIGINT AS momentum,
    coalesce(sum(if(win_flag = 1, 1, -1))
        OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_momentum
FROM game_sides
WHERE season IS NOT NULL AND day_num IS NOT NULL
WINDOW so_far AS (PARTITION BY league, season, team_id ORDER BY day_num, row_no, win_flag)
