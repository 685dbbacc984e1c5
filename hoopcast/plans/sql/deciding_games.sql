-- uses: all_results
SELECT league, season, least(w_team_id, l_team_id) AS low_team_id,
    greatest(w_team_id, l_team_id) AS high_team_id, (w_team_id <= l_team_id)::INT AS low_won,
    phase AS deciding_phase, row_no AS deciding_row_no, count(*) OVER pair AS meetings, w_team_id
FROM all_results
WHERE list_count([season, w_team_id, l_team_id]) = 3
WINDOW pair AS (PARTITION BY league, season, low_team_id, high_team_id)
QUALIFY row_number() OVER (pair ORDER BY phase = 'tourney' DESC, row_no DESC) = 1
