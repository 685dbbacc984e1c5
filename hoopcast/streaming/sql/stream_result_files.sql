-- uses: ingest_result_files
SELECT league, season, day_num, least(w_team_id, l_team_id) AS low_team_id,
    greatest(w_team_id, l_team_id) AS high_team_id, line_id, w_team_id, w_score, l_score, w_loc,
    num_ot
FROM ingest_result_files
QUALIFY row_number() OVER (PARTITION BY league, season, day_num, low_team_id, high_team_id
    ORDER BY received_at DESC, line_id DESC) = 1
