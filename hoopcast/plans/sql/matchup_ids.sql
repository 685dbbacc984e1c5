-- Every well-formed id of the template and the forecasts, with its three numbers.
SELECT id, try_cast(split_part(id, '_', 1) AS INT) AS season,
    try_cast(split_part(id, '_', 2) AS BIGINT) AS team1_id,
    try_cast(split_part(id, '_', 3) AS BIGINT) AS team2_id,
    least(team1_id, team2_id) AS low_team_id, greatest(team1_id, team2_id) AS high_team_id,
    if(contains(id, '_1'), ['M'], []) || if(contains(id, '_3'), ['W'], []) AS leagues
FROM (SELECT id FROM submission_template UNION SELECT id FROM forecasts)
WHERE regexp_full_match(id, '[0-9]+_[0-9]+_[0-9]+') AND list_count([season, team1_id, team2_id]) = 3
