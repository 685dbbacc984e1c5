-- uses: all_results
WITH sides AS (
    SELECT *, unnest([1, 0]) AS win_flag
    FROM all_results LEFT JOIN seasons USING (league, season)
    WHERE w_team_id IS NOT NULL AND l_team_id IS NOT NULL
)
SELECT phase, row_no, win_flag, league, season, day_num,
    day_zero + if(day_num BETWEEN 0 AND 365, day_num, NULL) AS game_date,
    if(win_flag = 1, w_team_id, l_team_id) AS team_id,
    if(win_flag = 1, l_team_id, w_team_id) AS opponent_id,
    if(win_flag = 1, w_score, l_score) AS points_scored,
    if(win_flag = 1, l_score, w_score) AS points_allowed,
    points_scored::BIGINT - points_allowed AS margin,
    CASE w_loc WHEN 'N' THEN 'N' WHEN 'H' THEN if(win_flag = 1, 'H', 'A')
        WHEN 'A' THEN if(win_flag = 1, 'A', 'H') END AS venue
FROM sides
