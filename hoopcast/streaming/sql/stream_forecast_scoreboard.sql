-- uses: publish_submissions
SELECT r.league, season, forecaster, count(*) AS games,
    avg(pow(pred - (w_team_id <= l_team_id)::INT, 2)) AS brier,
    avg(-ln(greatest(if(w_team_id <= l_team_id, pred, 1 - pred), 1e-15))) AS log_loss
FROM tourney_results r
JOIN publish_submissions
    ON id = season || '_' || least(w_team_id, l_team_id) || '_' || greatest(w_team_id, l_team_id)
WHERE w_team_id IS NOT NULL AND l_team_id IS NOT NULL
GROUP BY ALL
