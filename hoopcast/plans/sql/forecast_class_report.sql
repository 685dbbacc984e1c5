-- uses: grade_forecasts
WITH classes AS (
    SELECT league, forecaster, 'class_' || label AS report_line,
        coalesce(avg(correct::INT) FILTER (pred_class = label), 0) AS precision_score,
        coalesce(avg(correct::INT) FILTER (result = label), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        count(*) FILTER (result = label) AS support
    FROM (SELECT *, unnest([0, 1]) AS label FROM grade_forecasts)
    GROUP BY league, forecaster, label
)
SELECT * FROM classes
UNION ALL
SELECT league, forecaster, 'macro', avg(columns('_score$')), sum(support)::BIGINT
FROM classes GROUP BY league, forecaster
UNION ALL
SELECT league, forecaster, 'weighted', sum(columns('_score$') * support) / sum(support),
    sum(support)::BIGINT
FROM classes GROUP BY league, forecaster
