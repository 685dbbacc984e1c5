-- uses: matchup_ids, deciding_games
WITH usable AS (
    SELECT *, unnest(leagues) AS league
    FROM forecasts JOIN matchup_ids USING (id)
    WHERE pred BETWEEN 0 AND 1 AND NOT isnan(pred)
)
SELECT league, row_no, forecaster, season, pred, (pred > 0.5)::INT AS pred_class,
    (w_team_id = team1_id)::INT AS result, pred_class = result AS correct
FROM usable JOIN deciding_games USING (league, season, low_team_id, high_team_id)
