-- uses: matchup_ids
WITH final AS (
    SELECT forecaster, season || '_' || low_team_id || '_' || high_team_id AS id,
        arg_max(if(team1_id > team2_id, 1 - pred, pred), row_no) AS pred
    FROM forecasts JOIN matchup_ids USING (id)
    WHERE pred BETWEEN 0 AND 1 AND NOT isnan(pred)
    GROUP BY 1, 2
)
SELECT forecaster, id,
    CASE WHEN contains(id, '_1') THEN 'M' WHEN contains(id, '_3') THEN 'W' END AS league, pred
FROM final
