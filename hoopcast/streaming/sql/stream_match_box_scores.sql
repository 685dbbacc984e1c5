SELECT r.row_no AS result_row_no, b.row_no AS box_row_no, league, season,
    coalesce(r.w_score = b.w_score AND r.l_score = b.l_score, false) AS scores_agree,
    greatest(r.loaded_at, b.loaded_at) AS matched_at
FROM regular_results r JOIN box_scores b USING (league, season, day_num, w_team_id, l_team_id)
WHERE phase = 'regular' AND abs(epoch_us(r.loaded_at) - epoch_us(b.loaded_at)) <= 168 * 3600000000
