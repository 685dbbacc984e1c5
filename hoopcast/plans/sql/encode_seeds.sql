SELECT row_no, league, season, team_id, seed_code,
    try_cast(regexp_extract(substr(seed_code, 2, 2), '^[0-9]+$') AS INT) AS seed_number,
    try_cast(regexp_extract(seed_code, '[0-9]+') AS INT) AS encoded_seed
FROM tourney_seeds
