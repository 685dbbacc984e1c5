WITH games AS (
    SELECT league, day_zero + day_num AS played_on, w_score, l_score,
        make_timestamp(min(epoch_us(loaded_at)))::DATE AS arrived_on
    FROM regular_results JOIN seasons USING (league, season)
    WHERE list_count([w_team_id, l_team_id, w_score, l_score]) = 4 AND day_num BETWEEN 0 AND 365
    GROUP BY league, season, day_zero, day_num, w_team_id, l_team_id, w_score, l_score
)
SELECT league, date_trunc('week', played_on)::DATE AS week_start, count(*) AS games,
    avg(w_score) AS avg_w_score, avg(w_score::BIGINT - l_score) AS avg_margin,
    count(*) FILTER (arrived_on - played_on > 3) AS late_games
FROM games
GROUP BY ALL
