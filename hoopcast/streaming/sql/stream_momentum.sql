-- uses: build_momentum
SELECT league, season, team_id, count(*) AS games,
    arg_max(m.momentum, cumulative_games) AS momentum,
    max(m.momentum) AS peak_momentum, min(m.momentum) AS low_momentum,
    first(day_num ORDER BY m.momentum DESC, cumulative_games) AS peak_day
FROM build_momentum m
GROUP BY league, season, team_id
