SELECT 'regular' AS phase, * FROM regular_results
UNION ALL
SELECT 'tourney', * FROM tourney_results
