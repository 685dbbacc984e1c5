WITH cells AS (
    SELECT 'teams' AS table_name, league AS owner, columns(*) IS NULL FROM teams
    UNION ALL BY NAME
    SELECT 'regular_results' AS table_name, league AS owner, columns(*) IS NULL FROM regular_results
    UNION ALL BY NAME
    SELECT 'tourney_results' AS table_name, league AS owner, columns(*) IS NULL FROM tourney_results
    UNION ALL BY NAME
    SELECT 'tourney_seeds' AS table_name, league AS owner, columns(*) IS NULL FROM tourney_seeds
)
SELECT table_name, owner AS league, column_name, count(*) AS row_count,
    count(*) FILTER (is_null) AS null_count
FROM cells UNPIVOT (is_null FOR column_name IN (columns(* EXCLUDE (table_name, owner))))
GROUP BY ALL
