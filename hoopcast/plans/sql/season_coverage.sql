-- uses: game_sides
SELECT league, season, count(DISTINCT row_no) AS game_rows, count(DISTINCT team_id) AS team_count,
    count(DISTINCT (team_id, opponent_id)) FILTER (team_id <= opponent_id) AS pair_count,
    min(day_num) AS first_day, max(day_num) AS last_day
FROM game_sides
WHERE season IS NOT NULL
GROUP BY ALL
