-- uses: csv_fields
SELECT line_id, received_at, right(file_name, 19)[1] AS league,
    try_cast(digits[1] AS INT) AS season, try_cast(digits[2] AS INT) AS day_num,
    try_cast(digits[3] AS BIGINT) AS w_team_id, try_cast(digits[4] AS INT) AS w_score,
    try_cast(digits[5] AS BIGINT) AS l_team_id, try_cast(digits[6] AS INT) AS l_score,
    f[7] AS w_loc, try_cast(digits[8] AS INT) AS num_ot
FROM csv_fields
WHERE regexp_matches(file_name, '/[MW]RegularResults\.csv$') AND len(f) = 8
    AND list_count([season, day_num, w_team_id, w_score, l_team_id, l_score]) = 6
    AND (w_loc IS NULL OR w_loc IN ('H', 'A', 'N'))
    AND (f[8] IS NULL OR num_ot IS NOT NULL)
