-- uses: encode_seeds
SELECT DISTINCT ON (league, season, team_id) league, season, team_id, seed_code, seed_number
FROM encode_seeds
ORDER BY row_no
