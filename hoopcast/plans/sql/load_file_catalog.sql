-- uses: csv_fields
WITH kinds(base_name, dataset, league, width) AS (
    VALUES ('MRegularResults.csv', 'regular_results', 'M', 8),
        ('WRegularResults.csv', 'regular_results', 'W', 8),
        ('MGameCities.csv', 'game_cities', 'M', 5),
        ('WGameCities.csv', 'game_cities', 'W', 5),
        ('Cities.csv', 'cities', NULL, 3),
        ('Conferences.csv', 'conferences', NULL, 2)
)
SELECT file_name, coalesce(dataset, 'unknown') AS dataset, league, count(line_id) AS data_lines,
    count(*) FILTER (len(f) = width) AS loaded_lines, data_lines - loaded_lines AS malformed_lines
FROM (SELECT DISTINCT file_name FROM csv_lines)
LEFT JOIN csv_fields USING (file_name)
LEFT JOIN kinds ON base_name = split_part(file_name, '/', -1)
GROUP BY 1, 2, 3
