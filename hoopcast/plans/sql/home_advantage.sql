-- uses: game_sides
WITH hosted AS (
    SELECT *, (w_loc = 'H') = (win_flag = 1) AS at_home
    FROM game_sides
    WHERE team_id <> opponent_id AND scored - allowed IS NOT NULL AND w_loc IN ('H', 'A')
)
SELECT league, team_id, count(*) FILTER (at_home) AS home_games,
    count(*) FILTER (NOT at_home) AS away_games, avg(win_flag) FILTER (at_home) AS home_win_pct,
    avg(win_flag) FILTER (NOT at_home) AS away_win_pct,
    avg(scored - allowed) FILTER (at_home) - avg(scored - allowed) FILTER (NOT at_home)
        AS margin_gain
FROM hosted
GROUP BY ALL
