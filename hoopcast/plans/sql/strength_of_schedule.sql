-- uses: game_sides
WITH games AS (
    FROM game_sides WHERE season IS NOT NULL AND team_id <> opponent_id
),
shares AS (
    SELECT league, season, team_id, opponent_id,
        (sum(1 - win_flag) OVER opponent - sum(1 - win_flag) OVER pair)
            / nullif(count(*) OVER opponent - count(*) OVER pair, 0) AS share
    FROM games
    WINDOW opponent AS (PARTITION BY league, season, opponent_id),
        pair AS (PARTITION BY league, season, opponent_id, team_id)
)
SELECT league, season, team_id, count(*) AS games, count(DISTINCT opponent_id) AS opponents,
    avg(share) AS sos_rating
FROM shares
GROUP BY ALL
