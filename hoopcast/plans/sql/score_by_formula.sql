-- uses: build_matchup_features
SELECT league, id, season || '_' || team1_id || '_' || team2_id AS submission_id,
    1 / (1 + exp(-0.1 * point_diff_diff)) AS pred, (round(pred, 6) > 0.5)::INT AS pred_class
FROM build_matchup_features
