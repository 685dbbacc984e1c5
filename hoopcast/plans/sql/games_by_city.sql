-- uses: csv_fields
WITH hosts AS (
    SELECT right(file_name, 15)[1] AS league, try_cast(digits[1] AS INT) AS season,
        try_cast(digits[2] AS INT) AS day_num, try_cast(digits[3] AS BIGINT) AS w_team_id,
        try_cast(digits[4] AS BIGINT) AS l_team_id, try_cast(digits[5] AS BIGINT) AS city_id
    FROM csv_fields
    WHERE regexp_matches(file_name, '/[MW]GameCities\.csv$') AND len(f) = 5
        AND list_count([season, day_num, w_team_id, l_team_id, city_id]) = 5
    QUALIFY line_id = max(line_id) OVER (PARTITION BY league, season, day_num, w_team_id, l_team_id)
),
cities AS (
    SELECT try_cast(digits[1] AS BIGINT) AS city_id, f[2] AS city, f[3] AS state
    FROM csv_fields
    WHERE ends_with(file_name, '/Cities.csv') AND len(f) = 3 AND city_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY city_id)
)
SELECT city_id, city, state, count(*) AS games, count(*) FILTER (w_loc = 'N') AS neutral_games,
    avg(w_score::BIGINT + l_score) AS avg_total_points
FROM regular_results
JOIN hosts USING (league, season, day_num, w_team_id, l_team_id)
LEFT JOIN cities USING (city_id)
GROUP BY ALL
