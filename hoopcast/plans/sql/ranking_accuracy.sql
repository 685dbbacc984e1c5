-- uses: daily_ranks, all_results
WITH asked AS (
    SELECT * FROM all_results
    JOIN (SELECT DISTINCT season, system_name FROM daily_ranks) USING (season)
    WHERE league = 'M' AND day_num IS NOT NULL
)
SELECT g.season, g.system_name, count(*) AS called_games,
    count(*) FILTER (w.ordinal_rank < l.ordinal_rank) AS correct_games,
    correct_games / called_games AS accuracy
FROM asked g
ASOF JOIN daily_ranks w ON w.season = g.season AND w.system_name = g.system_name
    AND w.team_id = g.w_team_id AND g.day_num >= w.ranking_day_num
ASOF JOIN daily_ranks l ON l.season = g.season AND l.system_name = g.system_name
    AND l.team_id = g.l_team_id AND g.day_num >= l.ranking_day_num
WHERE w.ordinal_rank <> l.ordinal_rank
GROUP BY 1, 2
