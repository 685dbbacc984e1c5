-- uses: scored_sides
WITH members AS (
    SELECT league, season, team_id, min(lower(trim(conf_abbrev, ' '))) AS conf_abbrev
    FROM team_conferences
    WHERE season IS NOT NULL AND team_id IS NOT NULL AND trim(conf_abbrev, ' ') <> ''
    GROUP BY ALL
),
games AS (
    SELECT s.*, o.conf_abbrev AS other
    FROM scored_sides s
    JOIN members o ON o.league = s.league AND o.season = s.season AND o.team_id = s.opponent_id
)
SELECT m.league, m.season, conf_abbrev, count(DISTINCT m.team_id) AS member_count,
    count(*) FILTER (win_flag = 1) AS wins, count(*) FILTER (win_flag = 0) AS losses,
    avg(scored - allowed) AS avg_margin
FROM members m
LEFT JOIN games g
    ON g.league = m.league AND g.season = m.season AND g.team_id = m.team_id
    AND other <> conf_abbrev
GROUP BY ALL
