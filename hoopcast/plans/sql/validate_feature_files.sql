-- uses: label_matchups
SELECT league, feature_name, count(*) AS row_count, count(*) < 100 AS too_small,
    count(*) - count(value) AS null_count, min(value) AS min_value, max(value) AS max_value
FROM label_matchups UNPIVOT INCLUDE NULLS (value FOR feature_name IN (columns('_diff$')))
GROUP BY league, feature_name
