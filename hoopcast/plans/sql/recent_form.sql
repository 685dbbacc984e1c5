-- uses: build_momentum
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY league, season, team_id) AS games,
        cumulative_games - row_number()
            OVER (PARTITION BY league, season, team_id, win_flag ORDER BY cumulative_games) AS run
    FROM build_momentum
),
runs AS (
    SELECT *, count(*) OVER (PARTITION BY league, season, team_id, win_flag, run) AS length
    FROM placed
)
SELECT league, season, team_id, games,
    avg(win_flag) FILTER (cumulative_games > games - 10) AS last10_win_pct,
    max(length * win_flag) AS longest_win_streak,
    max(length * (1 - win_flag)) AS longest_loss_streak,
    arg_max(if(win_flag = 1, length, -length), cumulative_games) AS closing_streak
FROM runs
GROUP BY league, season, team_id, games
