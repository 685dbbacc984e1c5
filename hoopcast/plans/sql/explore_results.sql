-- uses: all_results
SELECT phase || '_results' AS table_name, league, column_name, count(value) AS value_count,
    avg(value) AS mean_value, stddev_samp(value - lowest) AS std_value,
    min(value)::DOUBLE AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value)::DOUBLE AS max_value
FROM (
    SELECT *, min(value) OVER (PARTITION BY phase, league, column_name) AS lowest
    FROM all_results UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (season, day_num, w_team_id, w_score, l_team_id, l_score, num_ot))
)
GROUP BY 1, 2, 3
