-- uses: ingest_result_files
WITH versions AS (
    SELECT *, false AS is_change, row_no AS position FROM regular_results
    WHERE list_count([season, day_num, w_team_id, l_team_id]) = 4
    UNION ALL BY NAME
    SELECT *, true AS is_change, line_id AS position FROM ingest_result_files
)
SELECT league, season, day_num, least(w_team_id, l_team_id) AS low_team_id,
    greatest(w_team_id, l_team_id) AS high_team_id, w_team_id, w_score, l_score, w_loc, num_ot,
    CASE WHEN bool_and(is_change) OVER game THEN 'inserted'
        WHEN is_change THEN 'updated' ELSE 'kept' END AS merge_action
FROM versions
WINDOW game AS (PARTITION BY league, season, day_num, low_team_id, high_team_id)
QUALIFY row_number() OVER (game ORDER BY is_change DESC, received_at DESC, position DESC) = 1
