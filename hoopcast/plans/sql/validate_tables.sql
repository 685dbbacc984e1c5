-- uses: all_results
WITH results AS (
    SELECT phase || '_results' AS table_name, count(row_no) AS checked_rows,
        count(row_no) FILTER (
            list_count([season, day_num, w_team_id, l_team_id, w_score, l_score]) < 6)
            AS missing_value,
        count(*) FILTER (w_team_id = l_team_id) AS same_team,
        count(*) FILTER (w_score <= l_score) AS score_order,
        count(row_no) FILTER (coalesce(w_loc, '') NOT IN ('H', 'A', 'N')) AS bad_location,
        count(*) FILTER (w_team_id IS DISTINCT FROM w.team_id
            OR l_team_id IS DISTINCT FROM l.team_id)
            AS unknown_team,
        count(game) - count(DISTINCT game) AS repeated_key
    FROM (
        SELECT *, if(list_count([season, day_num, w_team_id, l_team_id]) = 4,
            (league, season, day_num, list_sort([w_team_id, l_team_id])), NULL) AS game
        FROM (VALUES ('regular'), ('tourney')) phases(phase) LEFT JOIN all_results USING (phase)
    ) r
    LEFT JOIN teams w ON w.league = r.league AND w.team_id = w_team_id
    LEFT JOIN teams l ON l.league = r.league AND l.team_id = l_team_id
    GROUP BY phase
),
seeds AS (
    SELECT 'tourney_seeds' AS table_name, count(*) AS checked_rows,
        count(*) FILTER (season IS NULL OR seed_code IS NULL OR s.team_id IS NULL) AS missing_value,
        count(*) FILTER (NOT regexp_full_match(seed_code, '[WXYZ][0-9][0-9][ab]?')) AS bad_code,
        count(*) FILTER (s.team_id IS DISTINCT FROM t.team_id) AS unknown_team,
        count(season + s.team_id) - count(DISTINCT (s.league, season, s.team_id))
            FILTER (season + s.team_id IS NOT NULL) AS repeated_key
    FROM tourney_seeds s
    LEFT JOIN teams t ON t.league = s.league AND t.team_id = s.team_id
)
SELECT table_name, check_name, checked_rows, bad_rows
FROM results UNPIVOT (bad_rows FOR check_name IN
    (missing_value, same_team, score_order, bad_location, unknown_team, repeated_key))
UNION ALL
SELECT table_name, check_name, checked_rows, bad_rows
FROM seeds
UNPIVOT (bad_rows FOR check_name IN (missing_value, bad_code, unknown_team, repeated_key))
