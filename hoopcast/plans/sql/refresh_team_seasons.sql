-- uses: scored_sides
SELECT league, season, team_id, count(*) FILTER (win_flag = 1) AS wins,
    count(*) FILTER (win_flag = 0) AS losses,
    sum(scored)::BIGINT AS points_scored, sum(allowed)::BIGINT AS points_allowed,
    CASE WHEN min(epoch_us(loaded_at)) >= epoch_us(TIMESTAMP '2025-01-01') THEN 'inserted'
        WHEN max(epoch_us(loaded_at)) >= epoch_us(TIMESTAMP '2025-01-01') THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM scored_sides
GROUP BY ALL
