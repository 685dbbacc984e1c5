-- uses: all_results
WITH sides AS (
    SELECT league, w_team_id AS team_id, 1 AS won, w_score AS scored, l_score AS allowed
    FROM all_results
    UNION ALL
    SELECT league, l_team_id, 0, l_score, w_score FROM all_results
)
SELECT team_id, league, count(won) AS games, avg(won) AS win_pct,
    avg(scored) AS avg_points_scored, avg(allowed) AS avg_points_allowed
FROM teams LEFT JOIN sides USING (league, team_id)
GROUP BY ALL
