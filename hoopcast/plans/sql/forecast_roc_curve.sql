-- uses: grade_forecasts
WITH points AS (
    SELECT DISTINCT league, forecaster, dense_rank() OVER from_top AS point_no, pred AS threshold,
        sum(1 - result) OVER from_top / sum(1 - result) OVER whole AS fpr,
        sum(result) OVER from_top / sum(result) OVER whole AS tpr
    FROM grade_forecasts
    WINDOW whole AS (PARTITION BY league, forecaster),
        from_top AS (PARTITION BY league, forecaster ORDER BY pred DESC)
    QUALIFY min(result) OVER whole < max(result) OVER whole
)
SELECT * FROM points
UNION ALL
SELECT DISTINCT league, forecaster, 0, NULL, 0, 0 FROM points
